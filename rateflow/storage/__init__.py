"""Shared storage utilities: directories, individual files, Parquet output and scratch space."""
