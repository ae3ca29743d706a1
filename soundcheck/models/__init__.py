"""Predictive scores trained with Spark ML on features built by DataFrame aggregations."""
