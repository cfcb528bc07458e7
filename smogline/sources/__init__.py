"""Data sources: topics, the air-quality service, Parquet datasets and the warehouse."""
