"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces of that length and a rest.
Pieces go, longest first, into the open sequence that they fill best. Where none has room, a
sequence is opened at the permitted length that costs least for each token it is expected to
hold. At the end every sequence shrinks to the shortest permitted length that holds it.

Documents are dealt by a hash into independent groups of about ``GROUP_PIECES`` pieces. A
group leaves at most a few sequences partly filled, so the loss does not grow with the corpus.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

LENGTHS = (2048, 4096, 8192, 16384, 32768)
# Cost of a sequence beside its tokens: starting one costs as much as this many tokens.
OVERHEAD = 64
GROUP_PIECES = 50_000
PACKED = "sequence_id string, capacity long, doc_id long, piece long, piece_tokens long, offset long"


def best_fit(sizes: list[int], lengths: tuple[int, ...], overhead: int = OVERHEAD) -> tuple[list[int], list[int]]:
    """The bin of each piece and the final capacity of each bin. No piece exceeds max(lengths)."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left = sum(sizes)
    room: list[int] = []  # free space of open bins, ascending, without repeats
    bins_by_room: dict[int, list[int]] = {}
    used: list[int] = []
    placed = [0] * len(sizes)

    def keep(b: int, free: int) -> None:
        if free:
            if free not in bins_by_room:
                bins_by_room[free] = []
                bisect.insort(room, free)
            bins_by_room[free].append(b)

    for i in order:
        size = sizes[i]
        at = bisect.bisect_left(room, size)
        if at < len(room):
            free = room[at]
            b = bins_by_room[free].pop()
            if not bins_by_room[free]:
                del bins_by_room[free]
                room.pop(at)
        else:
            # What is left to place bounds how full a bin can get.
            capacity = min((c for c in lengths if c >= size), key=lambda c: ((c + overhead) / max(1, min(c, left)), c))
            b, free = len(used), capacity
            used.append(0)
        placed[i] = b
        used[b] += size
        left -= size
        keep(b, free - size)
    return placed, [next(c for c in lengths if c >= n) for n in used]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, text: str = "text", content: bool = False) -> DataFrame:
    """Packs documents, measured in UTF-8 bytes plus one end mark, into sequences.

    Returns one row per piece: sequence_id, capacity, doc_id, piece (0 for the first piece
    of a document), piece_tokens and offset (where the piece starts in its sequence). A NULL
    or empty text is its end mark alone. Rows that repeat a doc_id are packed each.

    With ``content`` every row also holds the bytes of its piece, without the end mark. Texts
    are found again by their SHA-256, so they never pass through the packing itself.
    """
    top = max(lengths)
    kept = ["digest"] if content else []
    if content:
        docs = docs.withColumn("digest", F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n"), *kept)
    pieces = sized.select(
        "doc_id", "n", *kept, F.posexplode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / top))).alias("p", "piece")
    ).select("doc_id", "piece", F.least(F.col("n") - F.col("piece") * top, F.lit(top)).alias("piece_tokens"), *kept)
    groups = sized.select(F.sum(F.ceil(F.col("n") / top))).first()[0] or 0
    groups = int(groups) // GROUP_PIECES + 1
    # The piece number is part of the hash, so one very long document is spread as well.
    pieces = pieces.withColumn("g", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def fill(key, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["piece_tokens", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        placed, capacity = best_fit(pdf.piece_tokens.tolist(), lengths)
        pdf["b"] = placed
        pdf["offset"] = pdf.groupby("b").piece_tokens.cumsum() - pdf.piece_tokens
        pdf["capacity"] = [capacity[b] for b in placed]
        pdf["sequence_id"] = [f"{key[0]}-{b}" for b in placed]
        return pdf[["sequence_id", "capacity", "doc_id", "piece", "piece_tokens", "offset", *kept]]

    packed = pieces.groupBy("g").applyInPandas(fill, PACKED + ", digest binary" * content)
    if not content:
        return packed
    data = docs.select("digest", size.alias("n"), F.coalesce(text, F.lit("")).cast("binary").alias("data"))
    cuts = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / top)),
        lambda p: F.substring(F.col("data"), (p * top + 1).cast("int"), F.lit(top)),
    )
    # Equal texts have equal pieces, of which one serves all.
    cut = data.select("digest", F.posexplode(cuts).alias("piece", "content"))
    cut = cut.groupBy("digest", F.col("piece").cast("long").alias("piece")).agg(F.first("content").alias("content"))
    return packed.join(cut, ["digest", "piece"]).select(*packed.drop("digest").columns, "content")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences packed from the documents table."""
    return pack(read_table(spark, source_dir, "documents"))
