"""Exact token-length histogram of a corpus and the totals it answers.

Documents are encoded once and aggregated by their encoded length. The histogram has one row
per distinct length however large the corpus is; suffix sums over it give, for every context
limit, how many documents are longer, how many tokens remain after truncation and how many
are lost, and which share of the documents fits (the quantiles).
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize_table
from strata.sources.tables import read_table

# How the rank files of byte-level vocabularies split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lengths per block of the suffix sums: one task sums one block.
BLOCK = 4096


class Encoder:
    """A byte-level BPE encoder that is shipped to tasks as the content of its rank file."""

    _built: dict = {}

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as f:
            self.ranks = f.read()
        self.name = os.path.basename(rank_file)

    def encoding(self):
        if self.name not in Encoder._built:
            import tiktoken

            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.ranks.splitlines())}
            Encoder._built[self.name] = tiktoken.Encoding(
                "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return Encoder._built[self.name]


def default_encoder() -> Encoder:
    """The 50k byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_lengths(docs: DataFrame, encoder: Encoder, text: str = "text") -> DataFrame:
    """One row per document with its encoded length ``n_tokens``; NULL and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def count(batches):
        encode = shared.value.encoding().encode_ordinary
        for batch in batches:
            lengths = [len(encode(t)) if t else 0 for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(lengths, pa.int64())})

    return docs.select(F.col(text)).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per encoded length."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each distinct length taken as the context limit, what the limit does to the corpus.

    Returns n_tokens (the limit), documents (of exactly that length), documents_longer,
    tokens_kept (all documents truncated to the limit), tokens_lost, and share_fitting (the
    share of documents no longer than the limit, so the q-quantile of the lengths is the
    first row with share_fitting >= q). An empty corpus has no rows.

    Sums run in blocks of lengths, with the totals of the later blocks added, so no task
    needs the whole histogram in order.
    """
    h = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("documents")
    )
    blocks = h.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
        F.sum("d").over(every).alias("all_d"),
        F.sum("t").over(every).alias("all_t"),
    )
    longer = (
        Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    )
    h = h.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_d")).alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_t")).alias("tokens_longer"),
        "all_d",
        "all_t",
    )
    lost = F.col("tokens_longer") - F.col("n_tokens") * F.col("documents_longer")
    return h.select(
        "n_tokens",
        "documents",
        "documents_longer",
        (F.col("all_t") - lost).alias("tokens_kept"),
        lost.alias("tokens_lost"),
        (1 - F.col("documents_longer") / F.col("all_d")).alias("share_fitting"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The effect of given context limits, whether or not a document has that length."""
    n, d = F.col("n_tokens"), F.col("documents")
    limit = F.explode(F.array(*[F.lit(x).cast("long") for x in limits])).alias("max_tokens")
    at = F.col("max_tokens")
    return (
        histogram.select("n_tokens", "documents", limit)
        .groupBy("max_tokens")
        .agg(
            F.sum(F.when(n > at, d).otherwise(0)).alias("documents_longer"),
            F.sum(F.least(n, at) * d).alias("tokens_kept"),
            F.sum(F.greatest(n - at, F.lit(0)) * d).alias("tokens_lost"),
        )
    )


def document_token_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of every context limit on the documents table."""
    docs = read_table(spark, source_dir, "documents")
    # Several sums read the histogram, so it is written and texts are encoded once.
    return context_limits(materialize_table(length_histogram(token_lengths(docs, default_encoder()))))
