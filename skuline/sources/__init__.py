"""Reading delivered CSV files, loading the raw table and publishing tables and views."""
