"""Column expressions for parsing scraped text. All use only built-in Spark functions and never raise."""
