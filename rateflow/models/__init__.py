"""Statistical models for monthly time series, fitted per market on executors or across all markets with MLlib."""
