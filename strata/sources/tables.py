"""Reading the source tables of a warehouse run.

A run reads its inputs from a folder holding one Parquet table per source, named after the
table (``<folder>/<table>.parquet``). Bronze schemas are applied explicitly, so scans prune
to the columns a plan needs and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import BRONZE


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scans one source table; bronze tables are read with their fixed schema."""
    reader = spark.read
    if name in BRONZE:
        reader = reader.schema(BRONZE[name])
    return reader.parquet(table_path(source_dir, name))


class Sources:
    """The source tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)
