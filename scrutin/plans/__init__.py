"""Jobs of (spark, folder): read the input tables from a folder and run an operator or a chain of them."""
