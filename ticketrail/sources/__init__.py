"""Input sources: directories of Parquet tables, databases and message topics."""
