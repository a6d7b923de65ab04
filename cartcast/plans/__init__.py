"""Batch jobs. Each ``*_sql`` module holds DuckDB reference queries used to test the matching job module."""
