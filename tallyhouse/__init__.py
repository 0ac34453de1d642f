"""Spark data warehouse, health scores and analytics for company financial statements."""
