"""Predefined analyses: each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that modify stored state run in a temporary workspace initialised from the input tables, which
are left unchanged. Each module has a companion ``*_sql`` module with equivalent DuckDB queries,
where SQL can express them, for independent validation.
"""
