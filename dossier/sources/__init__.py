"""Reading and writing: raw tables, headed CSV files and stored Parquet stages."""
