"""An hourly weather warehouse on Spark: landing, bronze, silver and gold, with quality checks."""
