"""Data sources: Parquet tables, a live broker or its retained log, and relational databases."""
