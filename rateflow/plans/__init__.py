"""Jobs that maintain the lakehouse layers, run as individual stages or as a full pipeline."""
