"""Runnable jobs: each takes a SparkSession and the folder of source tables and returns a
DataFrame (a table, a report or the findings of a check)."""
