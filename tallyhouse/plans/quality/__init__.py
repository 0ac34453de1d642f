"""Data quality checks for source data before loading and for the warehouse after loading."""
