"""Composite pipelines, and jobs that run them over a folder of tables."""
