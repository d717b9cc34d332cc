"""Readers: Parquet tables, header CSV, compressed yearly files, text files and landed lines."""
