"""Built-in jobs and reports for the ledger database's tables.

Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Jobs that
modify data work on copies stored in a new workspace; the input directory is never modified. Each
module has a companion ``*_sql`` module that defines the expected test results in DuckDB SQL.
"""
