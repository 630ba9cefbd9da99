"""Removes passages that repeat anywhere earlier in the corpus, to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document of smaller id, or before it in the same document.

Each such string is a suffix of its text, cut to ``LENGTH`` bytes. Sorting all of them would
move the corpus a hundred times over, so suffixes are first gathered by an anchor: the byte
range of ``ANCHOR`` bytes inside the string whose hash is smallest. Equal strings have equal
anchors, and neighbouring strings mostly share one, so the strings of one anchor travel as a
single block of text. Blocks whose anchor occurs once in the corpus never leave their task.
Where blocks of one anchor meet, their suffixes are sorted by prefix hashes, neighbours in that
order are compared byte by byte, and all but the earliest of equal suffixes are marked.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import BATCH_BYTES, RangeHashes, mix, text_slices
from strata.llm.workers import release_memory, tidy
from strata.sources.tables import read_table

LENGTH = 100
ANCHOR = 24
HINT_BITS = 26
BLOCKS_AT_ONCE = 4_000
FIRST_ID = -(2**63)
BLOCKS = "anchor long, doc_id long, key long, start long, strings int, body binary"


def _least_in_window(x: np.ndarray, w: int) -> np.ndarray:
    """The smallest of each w neighbours, from running minima of chunks of length w."""
    full = np.full(-(-len(x) // w) * w, np.iinfo(x.dtype).max, x.dtype)
    full[: len(x)] = x
    full = full.reshape(-1, w)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    back = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - w + 1], ahead[w - 1 : len(x)])


def anchored_blocks(data: bytes, offsets: np.ndarray):
    """Groups the strings of ``LENGTH`` bytes in some texts by their anchor.

    Returns (anchor hash, hash of the block, text, first string's start, strings) per block;
    a block is the range from its first string's start to its last string's end.
    """
    empty = np.array([], np.int64)
    if len(data) < LENGTH:
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    hashes = RangeHashes(np.frombuffer(data, np.uint8))
    at = np.arange(len(data) - ANCHOR + 1)
    gram = mix(hashes(at, at + ANCHOR))
    place = np.uint64((1 << max(BATCH_BYTES, len(data)).bit_length()) - 1)
    least = _least_in_window((gram & ~place) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(text[: len(data) - LENGTH + 1] == text[LENGTH - 1 :])
    if not len(start):
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    anchor = (least[start] & place).astype(np.int64)
    new = np.append(True, (np.diff(anchor) != 0) | (np.diff(text[start]) != 0))
    first = start[new]
    strings = np.diff(np.append(np.flatnonzero(new), len(start)))
    anchor = anchor[new]
    block = mix(hashes(first, first + strings + LENGTH - 1) + (anchor - first).astype(np.uint64))
    return gram[anchor], block, text[first], first, strings


def _earliest(group: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(indices of one earliest member of each group, whether each member comes after the earliest)."""
    order = np.lexsort((start, doc_id, group))
    new = np.append(True, np.diff(group[order].view(np.int64)) != 0)
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(group), bool)
    later[order] = (doc_id[order] != doc_id[head]) | (start[order] != start[head])
    return order[new], later


def _shared_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all anchors that occur more than once.

    It only spares work: an anchor that is in it by chance is sorted out later.
    """

    def count(batches):
        for batch in batches:
            found = [anchored_blocks(data, offsets)[0] for _, _, data, offsets in text_slices(batch.column(0))]
            anchors, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.array([], np.uint64), np.array([], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))], ["anchor", "n"])

    counted = docs.select("text").mapInArrow(tidy(count), "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    bits = counted.select(F.pmod("anchor", F.lit(1 << HINT_BITS)).alias("bit"))
    word, mask = F.expr("bit div 64").alias("w"), F.expr("shiftleft(1L, cast(bit % 64 as int))")
    words = bits.groupBy(word).agg(F.bit_or(mask).alias("bits")).toArrow()
    out = np.zeros(1 << (HINT_BITS - 6), np.int64)
    out[words["w"].to_numpy()] = words["bits"].to_numpy()
    return out


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(key, start, strings): runs of string starts that also occur earlier.

    ``docs`` has doc_id, key (a hash of the row) and text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs))

    def emit(batches):
        for batch in batches:
            ids, keys = (np.asarray(batch.column(i).to_numpy(zero_copy_only=False), np.int64) for i in (0, 1))
            for row, _, data, offsets in text_slices(batch.column(2)):
                anchor, block, text, first, strings = anchored_blocks(data, offsets)
                bit = (anchor % np.uint64(1 << HINT_BITS)).astype(np.int64)
                kept = (shared.value[bit >> 6] >> (bit & 63)) & 1 > 0
                anchor, block, text, first, strings = (x[kept] for x in (anchor, block, text, first, strings))
                if not len(anchor):
                    continue
                doc_id, start = ids[row + text], first - offsets[text]
                # Blocks that repeat within the slice are settled here; only the earliest travels.
                one, later = _earliest(block, doc_id, start)
                known = np.flatnonzero(later)
                sent = np.concatenate([one, known])
                bodies = [data[a : a + n + LENGTH - 1] for a, n in zip(first[one].tolist(), strings[one].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([anchor[one].view(np.int64), keys[row + text[known]] + start[known]])),
                    pa.array(doc_id[sent]), pa.array(keys[row + text[sent]]), pa.array(start[sent]),
                    pa.array(strings[sent].astype(np.int32)), pa.array(bodies + [None] * len(known), pa.binary()),
                ], ["anchor", "doc_id", "key", "start", "strings", "body"])

    def settle(batches):
        held, size = [], 0
        for batch in batches:
            whole = batch.filter(batch.column(5).is_null())
            yield pa.RecordBatch.from_arrays([whole.column(i) for i in (2, 3, 4)], ["key", "start", "strings"])
            held.append(batch.filter(batch.column(5).is_valid()))
            size += len(held[-1])
            if size >= BLOCKS_AT_ONCE:
                rows = pa.Table.from_batches(held).combine_chunks()
                anchors = rows["anchor"].to_numpy()
                # The last anchor may go on in the next batch.
                end = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
                yield from _settled(rows.slice(0, end))
                held, size = rows.slice(end).to_batches(), len(rows) - end
        if size:
            yield from _settled(pa.Table.from_batches(held).combine_chunks())

    blocks = docs.select("doc_id", "key", "text").mapInArrow(tidy(emit), BLOCKS)
    return blocks.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(tidy(settle), "key long, start long, strings int")


def _settled(blocks: pa.Table):
    """The later strings of blocks sorted by anchor, some whole anchors at a time."""
    anchors, at = blocks["anchor"].to_numpy(), 0
    while at < len(anchors):
        end = int(np.searchsorted(anchors, anchors[min(at + BLOCKS_AT_ONCE, len(anchors)) - 1], "right"))
        yield later_strings(blocks.slice(at, end - at))
        at = end


def later_strings(blocks: pa.Table) -> pa.RecordBatch:
    """Of the strings in some blocks, sorted by anchor, the runs that also start earlier in another."""
    anchor, doc_id, key, start, strings = (blocks[c].to_numpy().astype(np.int64) for c in ("anchor", "doc_id", "key", "start", "strings"))
    body = blocks["body"].combine_chunks().cast(pa.large_binary())
    data = np.frombuffer(b"".join(body.to_pylist()), np.uint8)
    begin = np.append(0, np.cumsum(strings + LENGTH - 1))
    hashes = RangeHashes(data)
    one, later = _earliest(mix(hashes(begin[:-1], begin[1:])) ^ anchor.view(np.uint64), doc_id, start)
    out = [(key[later], start[later], strings[later])]
    # Different blocks of one anchor may share some of their strings.
    one = np.sort(one)
    same = anchor[one][1:] == anchor[one][:-1]
    one = one[np.append(same, False) | np.append(False, same)]
    if len(one):
        block = np.repeat(one, strings[one])
        place = np.arange(len(block)) - np.repeat(np.cumsum(strings[one]) - strings[one], strings[one])
        at = begin[block] + place
        prefix = mix(hashes(at, at + LENGTH))
        order = np.lexsort((start[block] + place, doc_id[block], prefix))
        equal = prefix[order][1:] == prefix[order][:-1]
        pair = np.flatnonzero(equal)
        for i in range(0, len(pair), 1 << 13):
            p = pair[i : i + (1 << 13)]
            x, y = (data[at[order[q]][:, None] + np.arange(LENGTH)] for q in (p, p + 1))
            equal[p] = (x == y).all(axis=1)
        again = np.zeros(len(block), bool)
        again[order[1:]] = equal
        hit = np.flatnonzero(again)
        new = np.append(True, (np.diff(hit) != 1) | (np.diff(block[hit]) != 0))[: len(hit)]
        head = hit[new]
        out.append((key[block[head]], start[block[head]] + place[head], np.diff(np.append(np.flatnonzero(new), len(hit)))))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32))], ["key", "start", "strings"])


def _cut(texts: pa.Array, spans: pa.Array):
    """Yields (whole text, kept text, removed runs) for texts and the string runs to remove."""
    for text, runs in zip(texts, spans):
        data, merged = (text.as_py() or "").encode(), []
        for r in sorted((r["start"], r["start"] + r["strings"] + LENGTH - 1) for r in runs.as_py() or ()):
            if merged and r[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], r[1])
            else:
                merged.append([*r])
        edges = [0, *(x for run in merged for x in run), len(data)]
        yield data, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def _with_runs(docs: DataFrame) -> DataFrame:
    """Adds ``_runs``, the string runs to remove from each row's text."""
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("doc_id"), key.alias("key"), "text")
    runs = repeated_ranges(keyed).groupBy("key").agg(F.collect_set(F.struct("start", "strings")).alias("_runs"))
    return docs.withColumn("_key", key).join(runs.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns as they are.

    Characters that lose some of their bytes go entirely. n_chars, if present, is updated.
    """

    @F.arrow_udf("string")
    def kept(text: pa.Array, runs: pa.Array) -> pa.Array:
        out = pa.array((k.decode("utf-8", "ignore") for _, k, _ in _cut(text, runs)), pa.string())
        release_memory()
        return out

    out = _with_runs(docs)
    # Only texts that lose something are sent to Python: a function is called for every row, whatever stands around it.
    cut = kept(F.when(F.col("_runs").isNotNull(), F.col("text")), "_runs")
    out = out.withColumn("text", F.when(F.col("_runs").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def removal_report(docs: DataFrame) -> DataFrame:
    """What the removal of repeated passages does to each document.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 (of
    the remaining bytes). NULL counts as empty. Rows that repeat a doc_id are views of one
    document: a string at the same place in both is not a repetition.
    """
    kind = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"

    @F.arrow_udf(kind)
    def report(text: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [(len(d), len(d) - len(k), len(m), hashlib.sha256(k).hexdigest()) for d, k, m in _cut(text, runs)]
        names = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
        return pa.array([dict(zip(names, r)) for r in rows], pa.struct([(n, pa.int64()) for n in names[:3]] + [(names[3], pa.string())]))

    return _with_runs(docs.select("doc_id", "text")).select("doc_id", report("text", "_runs").alias("r")).select("doc_id", "r.*")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of the documents table, per document."""
    return removal_report(read_table(spark, source_dir, "documents"))
