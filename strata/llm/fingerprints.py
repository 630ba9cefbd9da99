"""Document fingerprints from closed syncmers over words.

A k-mer of ``INNER + SPAN - 1`` consecutive words is chosen when the smallest hash among its inner
``INNER``-word substrings lies at its first or last position. Whether a k-mer is chosen
depends on its own words alone, so a passage keeps its anchors wherever it stands, and two
texts that share a passage share the anchors inside it, in order.

Short texts have too few words for that. Below twice ``SHORT`` characters, shorter k-mers of
characters are chosen as well, and below ``SHORT`` those alone, so a text that an edit shortens
by up to half still shares a kind of anchor with what it was.

Everything is built-in array functions on the executors' JVM; no Python runs on rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

INNER = 2
SPAN = 8  # inner substrings of a k-mer; a power of two
SHORT = 400  # characters
CHARACTER_SPAN = SPAN // 2
NO_ID = -(2**63)


def _shifted(a: str, by: int, f) -> Column:
    """f of each element and the one ``by`` places on (NULL beyond the end)."""
    col = F.col(a)
    return F.zip_with(col, F.slice(col, by + 1, F.greatest(F.size(col), F.lit(1))), f)


def _with_chosen(df: DataFrame, units: Column, span: int, out: str) -> DataFrame:
    """Adds ``out``: the hashes of the chosen k-mers of an array of strings, in order of position.

    Where there is one k-mer at most, or none is chosen, all units together are one; no units give none.
    """
    w, s, m = f"_{out}_units", f"_{out}_inner", f"_{out}_least"
    kmer = INNER + span - 1
    df = df.withColumn(w, F.transform(units, lambda x: F.xxhash64(x)))
    df = df.withColumn(s, _shifted(w, 1, lambda a, b: F.xxhash64(a, b))).withColumn(m, F.col(s))
    step = 1
    while step < span:
        df = df.withColumn(m, _shifted(m, step, lambda a, b: F.least(a, b)))
        step *= 2
    chosen = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size(w) - kmer, F.lit(0))),
        lambda i: (F.size(w) <= kmer)
        | (F.get(F.col(m), i) == F.get(F.col(s), i))
        | (F.get(F.col(m), i) == F.get(F.col(s), i + (span - 1))),
    )
    df = df.withColumn(out, F.transform(chosen, lambda i: F.xxhash64(F.slice(F.col(w), i + 1, kmer))))
    df = df.withColumn(out, F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(F.size(out) == 0, F.array(F.xxhash64(w))).otherwise(F.col(out)))
    return df.drop(w, s, m)


def with_anchors(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the anchors of a non-NULL text, those of characters before those of words."""
    none = F.array().cast("array<string>")
    characters = F.when(F.length(text) < 2 * SHORT, F.split(F.lower(text), "")).otherwise(none)
    words = F.when(F.length(text) >= SHORT, F.split(F.lower(text), r"\s+")).otherwise(none)
    df = _with_chosen(df, characters, CHARACTER_SPAN, f"_{out}_characters")
    df = _with_chosen(df, words, SPAN, f"_{out}_words")
    return df.withColumn(out, F.concat(f"_{out}_characters", f"_{out}_words")).drop(f"_{out}_characters", f"_{out}_words")


def fingerprint(anchors: Column) -> Column:
    """The anchors as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(anchors, lambda x: F.lower(F.lpad(F.hex(F.shiftrightunsigned(x, 32)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors (Dice coefficient of the two sets), 0 to 1."""
    x, y = F.array_distinct(a), F.array_distinct(b)
    return 2 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y))


def with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next_text``, the text of the next document by doc_id; after the last comes the first.

    Rows are dealt to ranges of doc_id and each range looks ahead on its own; the first row
    of every range is added to the range before it. Missing ids come first; rows that repeat
    an id follow each other by text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("k"), "doc_id", "text")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select(F.col("k").cast("double")).approxQuantile("k", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    bounds = [int(b) for b in bounds]
    # Binary search in the list of bounds.
    places = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, len(bounds).bit_length())))])
    at = F.aggregate(
        steps, F.lit(0),
        lambda pos, step: F.when(F.get(places, pos + step - 1) <= F.col("k"), pos + step).otherwise(pos),
    )
    docs = docs.withColumn("r", at)
    # One number per range; there are as many ranges as there are shuffle partitions, times four.
    starts = sorted((x["r"], x["k"]) for x in docs.groupBy("r").agg(F.min("k").alias("k")).collect())
    if not starts:
        return docs.select("doc_id", "text", F.col("text").alias("next_text"))
    before = [(starts[i - 1][0], k, r) for i, (r, k) in enumerate(starts)]
    before = F.broadcast(spark.createDataFrame(before, "to int, k long, r int"))
    heads = docs.join(before, ["r", "k"]).groupBy("to").agg(F.min("text").alias("text"))
    heads = heads.select(F.lit(None).cast("long").alias("k"), F.lit(None).cast("long").alias("doc_id"), "text", F.col("to").alias("r"), F.lit(True).alias("head"))
    rows = docs.withColumn("head", F.lit(False)).unionByName(heads)
    from pyspark.sql import Window

    ahead = Window.partitionBy("r").orderBy("head", "k", "text")
    return rows.select("doc_id", "text", "head", F.lead("text").over(ahead).alias("next_text")).filter("not head").drop("head")


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its second half replaced.

    The last half of the characters (rounded down) gives way to as many from the start of
    the next document, or all of it if shorter. Returns doc_id, n_chars, edited_sha256, both
    fingerprints, near_edited and near_next (likeness to the edited text and to the next
    document). NULL texts count as empty; every row gives one result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    df = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    df = df.withColumn("edited", edited)
    for text, out in (("text", "own"), ("edited", "new"), ("next_text", "other")):
        df = with_anchors(df, text, out)
    return df.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("new")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the documents table and of its edited texts."""
    return edit_report(read_table(spark, source_dir, "documents"))
