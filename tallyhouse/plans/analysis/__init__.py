"""Exploratory statistics and peer comparison."""
