"""Whole jobs and the named queries, each a function of (spark, tables_dir)."""
