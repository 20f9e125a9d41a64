"""Whole jobs over a folder of landed tables: each function takes (spark, tables_dir)."""
