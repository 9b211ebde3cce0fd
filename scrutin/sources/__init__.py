"""Readers and writers: Parquet tables, result CSV files, the entity dictionary and vector stores."""
