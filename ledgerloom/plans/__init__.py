"""Warehouse models, analytics, checks and audit jobs: each a function of (spark, folder) or of DataFrames."""
