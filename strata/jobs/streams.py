"""Streaming loads as jobs over a folder of source tables: each drains the available input
with its checkpoint and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.streaming import flows


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return flows.stream_silver_sales(spark, source_dir)


def streaming_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return flows.stream_daily_sales(spark, source_dir)


def streaming_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return flows.stream_extract_ingest(spark, source_dir)
