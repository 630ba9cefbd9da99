"""Finds passages of a benchmark in documents, paraphrased or not.

Words are hashed into a fixed number of features. One pass over the corpus sums the term
counts of its passages into a small random sketch and counts how often each feature occurs;
the singular vectors of the benchmark's TF-IDF rows stacked on the weighted sketch span a
latent space. A second pass slides windows over every document and compares them with every
benchmark item by cosine in that space. The share of a window's weight on words that the
benchmark uses at all bounds its cosine with any item, so most windows are never projected.
Where an item comes close, the longest common subsequence of words decides, and a looser match
also needs the item's answer: its last sentence, or the last third of a single sentence. Items
shorter than the smallest window are also looked for word for word, at every place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import mix, text_slices, words_of
from strata.llm.workers import tidy
from strata.sources.tables import read_table

FEATURES = 1 << 14
SKETCH_ROWS = 48
RANK = 64
PASSAGE = 32  # words per passage of the sketch
WINDOWS, STRIDE = (16, 32, 64), 8
CLOSE, VERBATIM = 0.6, 0.99
FEW_WORDS = 8  # items with fewer words count only word for word
VOCABULARY_BITS = 22
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.6, 0.8
ITEMS_AT_ONCE = 1024
MATCH = "array<struct<item_id: bigint, cosine: double, common_words: double, answered: boolean>>"


def corpus_sketch(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(occurrences of each feature, random combinations of the passages' term counts).

    The work is one pass over all documents; each task sends ``SKETCH_ROWS`` + 1 rows of
    fixed length, which are added up on the executors.
    """

    def sketch(batches):
        total = np.zeros((SKETCH_ROWS + 1) * FEATURES, np.float32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = words_of(data, offsets)
                if not len(words.hashes):
                    continue
                feature = (words.hashes % np.uint64(FEATURES)).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.rows))
                place = np.arange(len(feature)) - words.rows[row]
                first = np.flatnonzero(place % PASSAGE == 0)
                size = np.diff(np.append(first, len(feature)))
                draw = mix(words.hashes[first] + size.astype(np.uint64))
                to = np.repeat((draw % np.uint64(SKETCH_ROWS)).astype(np.int64), size)
                sign = np.repeat(np.where(draw >> np.uint64(63), 1.0, -1.0), size)
                total[FEATURES:] += np.bincount(to * FEATURES + feature, sign, SKETCH_ROWS * FEATURES)
                total[:FEATURES] += np.bincount(feature, minlength=FEATURES)
        rows = total.reshape(-1, FEATURES)
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(rows)), pa.int32()), "sums": pa.array([r.tobytes() for r in rows], pa.binary())})

    def add(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(row, np.zeros(FEATURES))
                held[row] += np.frombuffer(sums.as_py(), np.float32)
        yield pa.RecordBatch.from_pydict({"row": pa.array(held, pa.int32()), "sums": pa.array([v.tobytes() for v in held.values()], pa.binary())})

    parts = docs.select("text").mapInArrow(tidy(sketch), "row int, sums binary")
    out = np.zeros((SKETCH_ROWS + 1, FEATURES))
    for r in parts.repartition(SKETCH_ROWS + 1, "row").mapInArrow(tidy(add), "row int, sums binary").collect():
        out[r["row"]] = np.frombuffer(r["sums"])
    return out[0], out[1:]


def common_subsequence(masks: dict[int, int], size: int, words) -> int:
    """Length of the longest common subsequence of an item and some words.

    ``masks`` has, for each word of the item, a bit for every place it stands at.
    """
    every = (1 << size) - 1
    free = every
    for w in words:
        m = masks.get(w)
        if m:
            hit = free & m
            free = ((free + hit) | (free - hit)) & every
    return size - free.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, w in enumerate(words):
        out[w] = out.get(w, 0) | 1 << i
    return out


def _answer(words: list[int], text: str) -> int:
    """How many words at the end of an item are its answer."""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    return max(1, len(re.findall(r"[^\x20\x09-\x0D]+", sentences[-1]))) if len(sentences) > 1 else -(-len(words) // 3)


def _hashes(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = words_of(data, offsets)
        out += [words.hashes[a:b] for a, b in zip(words.rows, words.rows[1:])]
    return out


@dataclass
class ItemIndex:
    """Benchmark items in the latent space, with their words for the exact comparison."""

    ids: list[int]
    words: list[list[int]]
    answers: list[list[int]]
    vocabulary: np.ndarray  # whether an item has a word with these hash bits
    weights: np.ndarray  # squared inverse document frequency of each feature
    project: np.ndarray  # features x rank
    vectors: np.ndarray  # rank x items

    @staticmethod
    def build(items: list[tuple[int, str]], held: np.ndarray, sketch: np.ndarray) -> ItemIndex:
        words = _hashes([text for _, text in items])
        answers = [w[-_answer(w, text) :] for w, (_, text) in zip(words, items)]
        idf = np.log((held.sum() / PASSAGE + 2) / (held + 1)).clip(0)
        tfidf = np.zeros((len(items), FEATURES))
        for row, w in zip(tfidf, words):
            np.add.at(row, (w % np.uint64(FEATURES)).astype(np.int64), 1.0)
        tfidf *= idf
        tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True).clip(1e-9)
        background = sketch * idf
        background *= np.linalg.norm(tfidf) / max(np.linalg.norm(background), 1e-9)
        basis = np.linalg.svd(np.vstack([tfidf, background]), full_matrices=False)[2][:RANK].T
        vectors = tfidf @ basis
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
        return ItemIndex(
            [i for i, _ in items], [w.tolist() for w in words], [w.tolist() for w in answers],
            np.bincount((np.concatenate(words) >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64), minlength=1 << VOCABULARY_BITS) > 0,
            (idf * idf).astype(np.float32),
            (idf[:, None] * basis).astype(np.float32), vectors.T.astype(np.float32),
        )

    def candidates(self, hashes: np.ndarray, rows: np.ndarray):
        """(row, item, window start, cosine, whole) of the windows close to an item.

        A ``whole`` window is as long as a short item and can only be a copy of it.
        """
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        feature = (hashes % np.uint64(FEATURES)).astype(np.int64)
        weight = self.weights[feature].astype(np.float64)
        known = weight * self.vocabulary[(hashes >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64)]
        weight, known = (np.append(0.0, np.cumsum(x)) for x in (weight, known))
        every = np.arange(len(hashes))
        strides = [(size, every[(every - rows[row]) % STRIDE == 0]) for size in WINDOWS]
        strides += [(size, every) for size in sorted({len(w) for w in self.words if len(w) < min(WINDOWS)})]
        for size, starts in strides:
            whole = size < min(WINDOWS)
            close = VERBATIM if whole else CLOSE
            ends = np.minimum(starts + size, rows[row[starts] + 1])
            bound = known[ends] - known[starts] >= close**2 * (weight[ends] - weight[starts])
            for at in range(0, len(kept := np.flatnonzero(bound)), 4096):
                start, end = starts[kept[at : at + 4096]], ends[kept[at : at + 4096]]
                words = np.minimum(start[:, None] + np.arange(size), len(hashes) - 1)
                v = np.einsum("ijk,ij->ik", self.project[feature[words]], (words < end[:, None]).astype(np.float32))
                v /= np.linalg.norm(v, axis=1, keepdims=True).clip(1e-6)
                cosine = v @ self.vectors
                w, item = np.nonzero(cosine >= close)
                yield from zip(row[start[w]].tolist(), item.tolist(), start[w].tolist(), cosine[w, item].tolist(), repeat(whole))

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        masks = [_masks(w) for w in self.words]
        distinct = [set(w) for w in self.words]
        answer_masks = [_masks(w) for w in self.answers]
        for first, _, data, offsets in text_slices(texts):
            words = words_of(data, offsets)
            best: dict[tuple[int, int], dict] = {}
            for row, item, start, cosine, whole in self.candidates(words.hashes, words.rows):
                n = len(self.words[item])
                if n < FEW_WORDS and not whole:
                    continue
                if whole and words.hashes[start : start + n].tolist() != self.words[item]:
                    continue
                lo, hi = max(words.rows[row], start - n), min(words.rows[row + 1], start + max(WINDOWS) + n)
                near = words.hashes[lo:hi].tolist()
                # Every word that is missing shortens the common subsequence by one at least.
                if len(distinct[item].difference(near)) > (1 - PARAPHRASED) * n:
                    continue
                share = self._densest(masks[item], n, near)
                if share < PARAPHRASED:
                    continue
                answer = self.answers[item]
                answered = common_subsequence(answer_masks[item], len(answer), near) >= ANSWERED * len(answer)
                known = best.get((row, item))
                if (share >= COPIED or answered) and (known is None or share > known["common_words"]):
                    best[row, item] = {"item_id": self.ids[item], "cosine": cosine, "common_words": share, "answered": answered}
            for (row, _), match in sorted(best.items()):
                out[first + row].append(match)
        return out

    @staticmethod
    def _densest(masks: dict[int, int], size: int, words: list[int]) -> float:
        """The largest share of an item in common with a stretch of about its own length."""
        if common_subsequence(masks, size, words) < PARAPHRASED * size:
            return 0.0
        span, step = size + size // 4 + 1, max(1, size // 8)
        return max(common_subsequence(masks, size, words[i : i + span]) for i in range(0, max(1, len(words) - span + step), step)) / size


def index_benchmark(docs: DataFrame, benchmark: DataFrame) -> list[ItemIndex]:
    """The benchmark as indexes of up to ``ITEMS_AT_ONCE`` items each. Items without words are left out."""
    held, sketch = corpus_sketch(docs)
    out, block = [], []
    for r in benchmark.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item_id", "text").distinct().toLocalIterator():
        block.append((r.item_id, r.text))
        if len(block) == ITEMS_AT_ONCE:
            out.append(ItemIndex.build(block, held, sketch))
            block = []
    return out + ([ItemIndex.build(block, held, sketch)] if block else [])


def matches_of(spark: SparkSession, index: ItemIndex):
    """A column function: the benchmark items that a text contains, an empty list for NULL or empty texts."""
    shared = spark.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common_words", pa.float64()), ("answered", pa.bool_())]))

    @F.arrow_udf(MATCH)
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.matches(texts), kind)

    return matches


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, cosine (of the
    closest window), common_words (share of the item's words found in order) and answered."""
    out = None
    for index in index_benchmark(docs, benchmark):
        found = docs.select("doc_id", F.explode(matches_of(docs.sparkSession, index)("text")).alias("m")).select("doc_id", "m.*")
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = docs.sparkSession.createDataFrame([], f"doc_id long, m {MATCH[6:-1]}").select("doc_id", "m.*")
    return out


def keep_unseen(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they are."""
    for index in index_benchmark(docs, benchmark):
        docs = docs.filter(F.size(matches_of(docs.sparkSession, index)("text")) == 0)
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
