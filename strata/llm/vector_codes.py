"""Compresses vectors to short codes: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are fitted in rounds that assign every part of every vector and then move each entry to
the mean of its parts. Tasks send sums and counts for each entry only. All arithmetic is in whole
numbers, so the codes do not depend on how rows are spread over tasks.

The nearest entry is found by Orchard's search. Each entry has a list of the others sorted by their
distance to it. From a current entry its list is followed; a closer entry becomes the current one
and its own list is followed from the beginning. The search ends where the list goes beyond twice
the current distance, since no entry farther off can be closer. Entries already compared are skipped.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.workers import tidy
from strata.operators.skew import lookup_join
from strata.session import materialize_table
from strata.sources.tables import read_table

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
LARGEST = 1 << 27  # whole components are cut off here, so that squared distances fit into 64 bits


def nearest_entries(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; of equally near ones the first."""
    between = ((codebook[:, None] - codebook[None]) ** 2).sum(axis=2)
    near = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, near, 1)
    rows = np.arange(len(points))
    current = np.zeros(len(points), np.int64)
    distance = ((points - codebook[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(codebook)), bool)
    visited[:, 0] = True
    place = np.zeros(len(points), np.int64)
    while len(rows):
        # Twice the distance is four times its square.
        rows = rows[place[rows] < len(codebook)]
        rows = rows[reach[current[rows], place[rows]] <= 4 * distance[rows]]
        entry = near[current[rows], place[rows]]
        place[rows] += 1
        new = ~visited[rows, entry]
        at, entry = rows[new], entry[new]
        visited[at, entry] = True
        d = ((points[at] - codebook[entry]) ** 2).sum(axis=1)
        better = (d < distance[at]) | ((d == distance[at]) & (entry < current[at]))
        at = at[better]
        current[at], distance[at], place[at] = entry[better], d[better], 0
    return current, distance


@dataclass
class Codebooks:
    """``entries`` has the shape (parts, entries, components of a part)."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances of every part of some vectors of whole numbers."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest_entries(parts[:, i], book) for i, book in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _whole_numbers(vectors: pa.Array) -> list[bytes | None]:
    """Vectors as packed whole numbers; NULL for missing and empty vectors and those with missing or infinite components."""
    out: list[bytes | None] = [None] * len(vectors)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().cast(pa.float64())
    missing = values.is_null().to_numpy(zero_copy_only=False)
    x = np.where(missing, np.nan, values.fill_null(0).to_numpy())
    finite = np.isfinite(x)
    x = np.floor(np.where(finite, x, 0) * SCALE).clip(-LARGEST, LARGEST).astype(np.int32)
    ends = np.cumsum(lengths)
    broken = np.append(0, np.cumsum(~finite))
    for i in np.flatnonzero((lengths > 0) & (broken[ends] == broken[ends - lengths])).tolist():
        out[i] = x[ends[i] - lengths[i] : ends[i]].tobytes()
    return out


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.int64)


def _slices(batches, rows: int = 5000):
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


def prepare(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding, label) with usable vectors, written once as packed whole numbers.

    Left out are NULL and empty vectors, those with NULL or non-finite components, and those that
    are not as long as the first usable one by vec_id.
    """

    def pack(batches):
        for batch in batches:
            packed = pa.array(_whole_numbers(batch.column(1)), pa.binary())
            whole = pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), packed], ["vec_id", "label", "vector"])
            yield whole.filter(packed.is_valid())

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    written = materialize_table(rows.mapInArrow(tidy(pack), "vec_id long, label string, vector binary"))
    first = written.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.octet_length("vector")).first()
    return written.filter(F.octet_length("vector") == (first[0] if first else 0))


def fit(prepared: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks fitted to all prepared vectors, starting from those with the smallest ids; None without vectors.

    Fewer vectors than ``entries`` give as many entries as there are vectors. An entry to which no
    part was assigned stays as it is. The length of the vectors must be a multiple of ``parts``.
    """
    first = prepared.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return None
    start = np.stack([np.frombuffer(r.vector, np.int32) for r in first]).astype(np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy())
    shape = books.entries.shape
    for _ in range(rounds):
        shared = prepared.sparkSession.sparkContext.broadcast(books.entries)

        def add_up(batches):
            books = Codebooks(shared.value)
            sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
            for batch in _slices(batches):
                vectors = _unpack(batch.column(0))
                codes = books.encode(vectors)[0]
                cut = vectors.reshape(len(vectors), parts, -1)
                for i in range(parts):
                    np.add.at(sums[i], codes[:, i], cut[:, i])
                    counts[i] += np.bincount(codes[:, i], minlength=shape[1])
            total = np.concatenate([sums.ravel(), counts.ravel()])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

        # One row for each component of the codebooks, whatever the number of vectors.
        found = prepared.select("vector").mapInArrow(tidy(add_up), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(int(np.prod(shape)) + shape[0] * shape[1], np.int64)
        total[found["at"].to_numpy()] = found["n"].to_numpy()
        sums, counts = total[: -shape[0] * shape[1]].reshape(shape), total[-shape[0] * shape[1] :].reshape(*shape[:2], 1)
        books = Codebooks(np.where(counts > 0, sums // counts.clip(1), books.entries))
    return books


def encode(prepared: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits for each part) and error (the squared distances' sum)."""
    shared = prepared.sparkSession.sparkContext.broadcast(books.entries)

    def run(batches):
        books = Codebooks(shared.value)
        for batch in _slices(batches):
            codes, errors = books.encode(_unpack(batch.column(2)))
            text = codes.astype(np.uint8).tobytes().hex()
            width = 2 * codes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string()), pa.array(errors.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    return prepared.select("vec_id", "label", "vector").mapInArrow(tidy(run), "vec_id long, label string, code string, error long")


def compressed(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors (vec_id, embedding, label) under codebooks fitted to them.

    Returns vec_id, code, error, label_error (the error of all vectors with the same label, NULL
    labels being equal) and codebooks_sha256. Repeated rows each give a row.
    """
    prepared = prepare(vectors)
    books = fit(prepared)
    if books is None:
        return prepared.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codes = materialize_table(encode(prepared, books))
    # A mark before every label sets NULL apart from all of them.
    codes = codes.withColumn("_label", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))
    totals = codes.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return lookup_join(codes, totals, "_label", "_of").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes and errors of the embeddings table."""
    return compressed(read_table(spark, source_dir, "embeddings"))
