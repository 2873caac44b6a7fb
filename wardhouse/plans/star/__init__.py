"""Build the star schema from raw files and run data quality checks on the result."""
