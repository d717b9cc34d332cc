"""Writers: CSV, Parquet, catalog tables, JSON documents and search-index bulk files."""
