"""Structured Streaming jobs that process Parquet files as they arrive in a directory."""
