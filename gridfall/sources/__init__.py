"""Readers for the source feeds: Parquet tables, move CSV files and paginated player JSON."""
