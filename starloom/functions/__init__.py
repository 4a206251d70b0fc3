"""Column expressions for the cleansing rules and their helpers, using only built-in Spark functions."""
