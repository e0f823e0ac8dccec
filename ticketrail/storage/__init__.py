"""Output storage: Parquet directories that become visible to readers only once fully written."""
