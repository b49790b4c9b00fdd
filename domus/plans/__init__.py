"""Composite jobs and the named queries, each a function of (SparkSession, tables folder)."""
