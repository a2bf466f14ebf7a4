"""Reading and publishing snapshot folders of Parquet tables."""
