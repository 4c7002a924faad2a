"""Queries and jobs, each a function of ``(spark, base_dir)`` over the operational tables."""
