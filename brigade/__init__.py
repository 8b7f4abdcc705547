"""Workforce and food-delivery analytics on Spark: typed loads, checks, cleaning and reports."""
