"""The warehouse layers: their tables, transformations and data quality checks."""
