"""Turns raw documents into packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of source
tables. All but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontaminate, near_duplicates, packing, repeats, toxicity
from strata.session import materialize_table
from strata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic; the scores are learnt from the labels table."""
    return toxicity.keep_harmless(docs, toxicity.train(docs, read_table(spark, source_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that occur earlier in the corpus; documents of which nothing is left go."""
    return repeats.without_repeats(docs).filter("text <> ''")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that contain an item of the benchmark table."""
    return decontaminate.keep_unseen(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents into training sequences; every piece comes with its bytes."""
    return packing.pack(docs, content=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs all stages over the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
