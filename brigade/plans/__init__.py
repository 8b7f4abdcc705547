"""The reports and jobs, each a function of (spark, source, parameters)."""
