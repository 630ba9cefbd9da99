"""Groups documents whose sets of word n-grams have a Jaccard similarity of at least 3/4.

Documents with the same set form one class, so copies are compared once. For two sets to be
that similar, they must share one of the first n - ceil(3n/4) + 1 shingles of each in any
common order; taking rare shingles first keeps those lists nearly free of chance matches.

Classes that share such a shingle are then grouped step by step. Each shingle's classes are
first compared with a single one among them, and those that are similar enough join its group.
A class and a group are opened to pairwise comparison only while they are still apart, so a
large group of near copies never yields all of its pairs, yet every link that could connect two
groups is tested on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.components import connected_components
from strata.llm.words import mix, text_slices, words_of
from strata.llm.workers import tidy
from strata.session import materialize_table
from strata.sources.tables import read_table

WORDS = 5
# Shingles whose frequency is known to every task; all others count as rare.
KNOWN_FREQUENCIES = 1 << 19
HINT_BITS = 24
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, words: int = WORDS):
    """Yields (row, sorted hashes of the text's distinct word n-grams); texts without words are left out."""
    for first, _, data, offsets in text_slices(texts):
        w = words_of(data, offsets)
        grams = w.hashes.copy()
        for k in range(1, words):
            if len(grams) > k:
                grams[:-k] = mix(grams[:-k] * _FACTOR + w.hashes[k:])
        for i in range(len(offsets) - 1):
            a, b = w.rows[i], w.rows[i + 1]
            if b - a >= words:
                yield first + i, np.unique(grams[a : b - words + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in w.hashes[a:b]:
                    short = mix(np.array([short * _FACTOR + h]))[0]
                yield first + i, np.array([short])


def signature(shingles: np.ndarray) -> int:
    """A hash of a whole set, as a signed 64-bit number."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _summaries(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and the signature of each document's set (NULL for an empty set)."""

    def summarise(batches):
        for batch in batches:
            n, sig = [0] * len(batch), [None] * len(batch)
            for row, s in shingle_sets(batch.column(1)):
                n[row], sig[row] = len(s), signature(s)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(sig, pa.int64())], ["doc_id", "n_shingles", "sig"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(summarise), "doc_id long, n_shingles long, sig long")


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that repeat within a batch of documents, sorted, with their rank by frequency.

    The list only orders shingles, so its fixed length affects speed and not results.
    """

    def count(batches):
        for batch in batches:
            held = [s for _, s in shingle_sets(batch.column(0))]
            shingles, n = np.unique(np.concatenate(held) if held else np.array([], np.uint64), return_counts=True)
            kept = n > 2
            yield pa.RecordBatch.from_arrays([pa.array(shingles[kept].view(np.int64)), pa.array(n[kept], pa.int64())], ["shingle", "n"])

    top = docs.select("text").mapInArrow(tidy(count), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = top.orderBy(F.desc("n"), "shingle").limit(KNOWN_FREQUENCIES).toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - np.arange(len(shingles)))[order]


def _index(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(shingle, sig, n, most): the leading shingles that a class shares with another class.

    ``n`` is the size of the class's set and ``most`` how many of it do not come before the
    shingle in the common order: the overlap with a class that shares none of those before it
    is no larger.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def lead(batches):
        known, rank = shared.value
        for batch in batches:
            seen, out = set(), []
            for _, s in shingle_sets(batch.column(0)):
                sig = signature(s)
                if sig in seen:
                    continue
                seen.add(sig)
                at = np.searchsorted(known, s).clip(max=max(len(known) - 1, 0))
                place = np.where(known[at] == s, rank[at], 0) if len(known) else np.zeros(len(s), np.int64)
                first = np.lexsort((s, place))[: len(s) - (3 * len(s) + 3) // 4 + 1]
                out.append((s[first].view(np.int64), np.full(len(first), sig), np.full(len(first), len(s)), len(s) - np.arange(len(first)), place[first] > 0))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.array([], t) for t in (np.int64, np.int64, np.int64, np.int64, bool)]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32)), pa.array(columns[4])], ["shingle", "sig", "n", "most", "known"])

    rows = docs.select("text").mapInArrow(tidy(lead), "shingle long, sig long, n int, most int, known boolean")
    # Frequent shingles are shared for certain; only rare ones are gathered to see whether they are.
    alone = F.when(F.col("known"), F.col("sig")).otherwise(0)
    by = Window.partitionBy("shingle", alone)
    least, most = F.min("sig").over(by), F.max("sig").over(by)
    return rows.withColumn("shared", F.col("known") | (least != most)).filter("shared").select("shingle", "sig", "n", "most").distinct()


def _hint(sigs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bits of all given signatures are set."""
    bits = sigs.select(F.pmod("sig", F.lit(1 << HINT_BITS)).alias("bit"))
    word, mask = F.expr("bit div 64").alias("w"), F.expr("shiftleft(1L, cast(bit % 64 as int))")
    words = bits.groupBy(word).agg(F.bit_or(mask).alias("bits")).toArrow()
    out = np.zeros(1 << (HINT_BITS - 6), np.int64)
    out[words["w"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _sets(docs: DataFrame, sigs: DataFrame) -> DataFrame:
    """(sig, shingles): the sets of at least the given classes, four bytes for each shingle."""
    shared = docs.sparkSession.sparkContext.broadcast(_hint(sigs))

    def keep(batches):
        for batch in batches:
            out = {}
            for _, s in shingle_sets(batch.column(0)):
                sig = signature(s)
                if shared.value[sig % (1 << HINT_BITS)]:
                    out[sig] = np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64()), pa.array(out.values(), pa.binary())], ["sig", "shingles"])

    return docs.select("text").mapInArrow(tidy(keep), "sig long, shingles binary")


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * common >= 75 * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    hint = pairs.sparkSession.sparkContext.broadcast(_hint(pairs.select(F.explode(F.array("a", "b")).alias("sig"))))

    @F.arrow_udf("boolean")
    def needed(sig: pa.Array) -> pa.Array:
        return pa.array(hint.value[sig.to_numpy() % (1 << HINT_BITS)])

    sets = sets.filter(needed("sig")).dropDuplicates(["sig"])
    left = pairs.join(sets.select(F.col("sig").alias("a"), F.col("shingles").alias("x")), "a")
    both = left.join(sets.select(F.col("sig").alias("b"), F.col("shingles").alias("y")), "b")
    return both.filter(F.arrow_udf(_similar, "boolean")("x", "y")).select("a", "b")


def _fits(n: Column, most: Column, n2: Column, most2: Column) -> Column:
    """Whether sets of these sizes can be similar if the shingle at hand is the first that they share."""
    return 7 * F.least(most, most2) >= 3 * (n + n2)


def group_classes(docs: DataFrame) -> DataFrame:
    """(node, root) for the classes of equal sets that have a similar class."""
    index = materialize_table(_index(docs, _frequent(docs)))
    sets = materialize_table(_sets(docs, index))
    links = roots = None
    # Compare with one class for each shingle, first with the one that has fewest rarer
    # shingles and so is similar to most others, then with any; last compare whatever is still apart.
    for order in (F.struct(1 - F.col("most") / F.col("n"), F.hash("sig")), F.hash("sig"), None):
        at = index.withColumn("root", F.col("sig"))
        if roots is not None:
            at = index.join(roots, index.sig == roots.node, "left").select("shingle", "sig", "n", "most", F.coalesce("root", "sig").alias("root"))
        apart = at.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x <> y").select("shingle")
        at = at.join(apart, "shingle")
        other = at
        if order is not None:
            other = at.groupBy("shingle").agg(F.min(F.struct(order.alias("o"), "sig", "n", "most", "root")).alias("c")).select("shingle", "c.*")
        other = other.select("shingle", F.col("sig").alias("sig2"), F.col("n").alias("n2"), F.col("most").alias("most2"), F.col("root").alias("root2"))
        pairs = at.join(other, "shingle").filter((F.col("root") != F.col("root2")) & _fits(*map(F.col, ("n", "most", "n2", "most2"))))
        pairs = materialize_table(pairs.select(F.least("sig", "sig2").alias("a"), F.greatest("sig", "sig2").alias("b")).distinct())
        found = _links(pairs, sets)
        links = materialize_table(found if roots is None else found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        roots = materialize_table(connected_components(links))
    return roots


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links
    between similar documents. A text of fewer than five words is one shingle; a text
    without words, NULL included, is linked with nothing. Every input row gives one row.
    """
    summary = materialize_table(_summaries(docs))
    roots = group_classes(docs)
    known = summary.join(roots, summary.sig == roots.node, "left").select("doc_id", "n_shingles", F.coalesce("root", "sig").alias("root"))
    least = known.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return known.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller doc_id, with their columns as they are.

    Documents without words stay, and so do rows without a doc_id.
    """
    groups = near_duplicate_groups(docs).filter("component_id < doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(groups, docs.doc_id == groups["_dropped"], "left_anti").dropDuplicates(["doc_id", "text"])


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near duplicates in the documents table."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
