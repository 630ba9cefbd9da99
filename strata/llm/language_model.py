"""Scores documents with a small causal self-attention model over subword ids.

Texts are encoded with a public subword vocabulary, to which the corpus's common words are
added as ids of their own; rarer words are spelled in subwords. The model reads every id by an
embedding of its own, added to one that its class shares, so an id it never met is read as its
class. It predicts the class of the next subword; which subword of the class follows is given by
the counts of the whole training corpus. Documents are cut into overlapping windows: each window gives
its first half as context and scores its second half, so every token is scored once with at
least ``STEP`` tokens of context where the document has them. Windows are scored in batches of
masked attention in numpy.

Training runs on the executors: in each round every task fits the parameters to its own part of
the training documents, and the results are averaged by the number of tokens behind them. The
windows of all training documents are dealt over the rounds, so every token is learnt from once.

Every document also gets a baseline, the log-probability of its words under their corpus
frequencies, which tells how much the model gains from subwords and order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.tokens import Encoder, default_encoder
from strata.llm.words import LOWER, text_slices, words_of
from strata.llm.workers import release_memory, reuse_memory, tidy
from strata.session import materialize_table
from strata.sources.tables import read_table

STEP = 16  # tokens scored by a window; as many before them are context
WIDTH = 16
CLASSES = 24 + 6 * 6 + 20 + 6 * 8
# Ids with a class of their own, and bands of frequency that the rest of each topic shares,
# among common words and among subwords.
TOPICS, TOPIC_WORDS = 6, 64
WORD_CLASSES, SUBWORD_CLASSES = (24, 6), (20, 8)
START = CLASSES  # stands before the first token
ROUNDS = 3
LEAST_READ = 8  # a task reports an id's own embedding if it read the id so often in a round
OWN_RATE = 5  # how much faster than the shared parameters an id's own embedding learns at first
COMMON_WORDS = 1 << 20
END = 0x7E57E2D0C5
SHAPES = {"embed": (CLASSES + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
          "near": (2 * STEP,), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
# Parameters travel as rows of WIDTH numbers, which every shape fills completely.
SHARED_ROWS = sum(int(np.prod(s)) for s in SHAPES.values()) // WIDTH
NUMBERS = [f"x{i}" for i in range(WIDTH)]
ENCODED = "id long, doc_id long, held_out boolean, n_tokens long, common_sum double, common_known long, rare binary, ids binary"


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exponentials over the last axis, their sums, and the exponents.

    Exponents are shifted by their maximum only if the sums overflow or vanish otherwise.
    """
    for shifted in (False, True):
        if shifted:
            x = x - x.max(axis=-1, keepdims=True)
        with np.errstate(over="ignore"):
            e = np.exp(x)
            total = e @ np.ones((x.shape[-1], 1), np.float32)
        if np.isfinite(total).all() and (total > 0).all():
            break
    return e, total, x


def _first_embeddings(ids: int) -> np.ndarray:
    """What tells ids of one class apart before anything is learnt about them."""
    return np.random.default_rng(6).standard_normal((ids, WIDTH), np.float32) * np.float32(0.02)


class AttentionModel:
    """One layer of single-head attention with a residual path, a bias by distance and a softmax over classes.

    ``classes`` holds the class of every id and, last, that of the mark before the first token.
    """

    def __init__(self, parameters: dict[str, np.ndarray], classes: np.ndarray):
        self.p, self.classes = parameters, classes

    def packed(self) -> tuple:
        """The model without the ids' embeddings that are as they began, to be sent to tasks."""
        at = np.flatnonzero((self.p["own"] != _first_embeddings(len(self.classes))).any(axis=1))
        return {k: self.p[k] for k in SHAPES}, at, self.p["own"][at], self.classes.astype(np.uint8)

    @staticmethod
    def unpacked(shared: dict, at: np.ndarray, own: np.ndarray, classes: np.ndarray) -> AttentionModel:
        table = _first_embeddings(len(classes))
        table[at] = own
        return AttentionModel({k: v.copy() for k, v in shared.items()} | {"own": table}, classes.astype(np.int64))

    @staticmethod
    def initial(class_counts: np.ndarray, classes: np.ndarray | None = None) -> AttentionModel:
        """An untrained model; without ``classes`` every class is one id."""
        classes = np.append(np.arange(CLASSES) if classes is None else classes, START)
        draw = np.random.default_rng(5)
        p = {k: (draw.normal(size=s) * 0.2).astype(np.float32) for k, s in SHAPES.items()}
        p["near"] = (-0.3 * np.arange(2 * STEP)).astype(np.float32)
        p["out"] *= 0.1
        p["bias"] = np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32)
        p["own"] = _first_embeddings(len(classes))
        return AttentionModel(p, classes)

    def forward(self, windows: np.ndarray):
        """Log-probabilities of the classes at the last ``STEP`` places of each window, and what training needs."""
        (_, total, logits), state = self._attend(windows)
        logits -= np.log(total)
        return logits, state

    def next_logs(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of the class of each of the last ``STEP`` ids of each window."""
        (_, total, logits), _ = self._attend(windows)
        return logits[np.arange(len(logits)), self._next_classes(windows)] - np.log(total[:, 0])

    def _next_classes(self, windows: np.ndarray) -> np.ndarray:
        return np.minimum(self.classes[windows[:, STEP:]].ravel(), CLASSES - 1)

    def _attend(self, windows: np.ndarray):
        """Exponentials over the classes, their sums and the exponents, and what training needs."""
        p = self.p
        x = p["embed"][self.classes[windows[:, :-1]]] + p["own"][windows[:, :-1]]
        asked = x[:, STEP - 1 :]
        q, k, v = asked @ p["query"], x @ p["key"], x @ p["value"]
        scale = np.float32(WIDTH**-0.5)
        distance = np.arange(STEP - 1, 2 * STEP - 1)[:, None] - np.arange(2 * STEP - 1)
        near = np.where(distance >= 0, p["near"][np.abs(distance)], np.float32(-1e9))
        weight, total, _ = _exponentials((q * scale) @ k.transpose(0, 2, 1) + near)
        weight /= total
        hidden = asked + weight @ v
        logits = hidden.reshape(-1, WIDTH) @ p["out"]
        logits += p["bias"]
        return _exponentials(logits), (x, asked, q, k, v, distance, weight, hidden)

    def gradients(self, windows: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-probability of the scored places.

        Those of the ids' own embeddings are given for the distinct ids read, in ascending order.
        """
        p, ((d, total, _), (x, asked, q, k, v, distance, weight, hidden)) = self.p, self._attend(windows)
        share = scored.reshape(-1, 1) / np.float32(max(1, scored.sum()))
        d *= share / total
        d[np.arange(len(d)), self._next_classes(windows)] -= share[:, 0]
        g = {"out": hidden.reshape(-1, WIDTH).T @ d, "bias": d.sum(axis=0)}
        dh = (d @ p["out"].T).reshape(hidden.shape)
        dw, dv = dh @ v.transpose(0, 2, 1), weight.transpose(0, 2, 1) @ dh
        ds = weight * (dw - (dw * weight).sum(axis=2, keepdims=True))
        g["near"] = np.bincount(np.abs(distance).ravel(), np.where(distance >= 0, ds.sum(axis=0), 0).ravel(), 2 * STEP).astype(np.float32)
        ds /= np.float32(WIDTH**0.5)
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        flat = lambda a: a.reshape(-1, WIDTH)
        g |= {"query": flat(asked).T @ flat(dq), "key": flat(x).T @ flat(dk), "value": flat(x).T @ flat(dv)}
        dx = dk @ p["key"].T + dv @ p["value"].T
        dx[:, STEP - 1 :] += dh + dq @ p["query"].T
        read, back = np.unique(windows[:, :-1], return_inverse=True)
        order = np.argsort(back.ravel(), kind="stable")
        g["own"] = np.add.reduceat(flat(dx)[order], np.searchsorted(back.ravel()[order], np.arange(len(read))))
        g["embed"] = np.zeros(SHAPES["embed"], np.float32)
        np.add.at(g["embed"], self.classes[read], g["own"])
        return g

    def fit(self, batches, rate: float = 0.01) -> tuple[int, np.ndarray]:
        """Fits to batches of (windows, scored); returns the number of tokens seen and how often each id was read.

        Shared parameters follow Adam. The ids' own embeddings follow Adagrad with one rate an
        id, so that rare ids learn from their few places.
        """
        times, squares = np.zeros(len(self.classes), np.int64), np.zeros(len(self.classes), np.float32)
        m = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
        v, seen, t = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}, 0, 0
        for windows, scored in batches:
            t, seen = t + 1, seen + int(scored.sum())
            gradients = self.gradients(windows, scored)
            read, n = np.unique(windows[:, :-1], return_counts=True)
            own = gradients.pop("own")
            times[read] += n
            squares[read] += (own * own).mean(axis=1)
            self.p["own"][read] -= (OWN_RATE * rate) * own / (np.sqrt(squares[read]) + np.float32(1e-6))[:, None]
            for k, g in gradients.items():
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                step = rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-6)
                self.p[k] = (self.p[k] - step).astype(np.float32)
        return seen, times


def windows_of(ids: np.ndarray, rows: np.ndarray, start_mark: int, size: int = 256, part: int = 0, parts: int = 1):
    """Yields (windows, index of the scored tokens, mask): every token is scored in one window.

    With several ``parts``, the windows of one of them.
    """
    counts = np.diff(rows)
    each = -(-counts // STEP)
    row = np.repeat(np.arange(len(counts)), each)
    start = rows[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each))
    row, start = row[part::parts], start[part::parts]
    for i in range(0, len(start), size):
        at = start[i : i + size, None] + np.arange(-STEP, STEP)
        lo, hi = rows[row[i : i + size], None], rows[row[i : i + size] + 1, None]
        windows = np.where((at >= lo) & (at < hi), ids[at.clip(0, len(ids) - 1)], start_mark)
        yield windows, at[:, STEP:].clip(0, len(ids) - 1), at[:, STEP:] < hi


def _common_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words that repeat in the documents, sorted."""

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                h, n = np.unique(words_of(data, offsets).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["h", "n"])

    top = docs.select("text").mapInArrow(tidy(count), "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).filter("n > 1").orderBy(F.desc("n"), "h").limit(COMMON_WORDS)
    return np.sort(top.select("h").toArrow()["h"].to_numpy().view(np.uint64))


def _find(common: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(common, hashes).clip(max=max(len(common) - 1, 0))
    return at, common[at] == hashes if len(common) else np.zeros(len(hashes), bool)


def _count_common(docs: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often each common word occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def count(batches):
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                at, hit = _find(shared.value, words_of(data, offsets).hashes)
                total += np.bincount(at[hit], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = docs.select("text").mapInArrow(tidy(count), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(common), np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def _spelled(common: np.ndarray, hit: np.ndarray, parts: list[list[int]], back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some words in order, and where each word's ids begin and the last one's end.

    ``hit`` marks the common words, whose ids are in ``common``, one each. The others are spelled
    as the ``parts`` that ``back`` names. The work grows with these words, not with the vocabulary.
    """
    length = np.array([len(p) for p in parts], np.int64)
    flat = np.array([i for p in parts for i in p], np.uint32)
    size = np.ones(len(hit), np.int64)
    rare = size[~hit] = length[back]
    stop = np.append(0, np.cumsum(size))
    ids = np.empty(stop[-1], np.uint32)
    ids[stop[:-1][hit]] = common
    begin = (np.cumsum(length) - length)[back]
    ids[np.repeat(~hit, size)] = flat[np.repeat(begin - (np.cumsum(rare) - rare), rare) + np.arange(rare.sum())]
    return ids, stop


def _encode(docs: DataFrame, encoder: Encoder, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Subword ids, the common words' part of the baseline and the rare words of every document."""
    shared = docs.sparkSession.sparkContext.broadcast((encoder, common, counts))

    def encode(batches):
        encoder, common, counts = shared.value
        ids_of, vocabulary = encoder.encoding().encode_ordinary, encoder.encoding().n_vocab
        logs = np.log10(counts + 0.5)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(3)):
                words = words_of(data, offsets)
                at, hit = _find(common, words.hashes)
                _, one, back = np.unique(words.hashes[~hit], return_index=True, return_inverse=True)
                start, stop = words.start[~hit][one].tolist(), words.end[~hit][one].tolist()
                lower = data.translate(LOWER)
                parts = [ids_of(" " + lower[a:b].decode("utf-8", "replace")) for a, b in zip(start, stop)]
                ids, stop = _spelled(at[hit] + vocabulary, hit, parts, back)
                sums = np.append(0, np.cumsum(np.where(hit, logs[at], 0.0) if len(logs) else np.zeros(len(hit))))
                known = np.append(0, np.cumsum(hit & (counts[at] > 0) if len(logs) else hit))
                r = words.rows
                rare = [words.hashes[a:b][~hit[a:b]].tobytes() for a, b in zip(r, r[1:])]
                held = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([
                    held.column(0), held.column(1), held.column(2), pa.array(np.diff(r) + 1), pa.array(sums[r[1:]] - sums[r[:-1]]),
                    pa.array(known[r[1:]] - known[r[:-1]]), pa.array(rare, pa.binary()),
                    pa.array([ids[stop[a] : stop[b]].tobytes() for a, b in zip(r, r[1:])], pa.binary()),
                ], [f.split()[0] for f in ENCODED.split(", ")])

    return materialize_table(docs.withColumn("id", F.monotonically_increasing_id()).select("id", "doc_id", "held_out", "text").mapInArrow(tidy(encode), ENCODED))


def _rare_words(encoded: DataFrame) -> DataFrame:
    """Each document's rare-word part of the baseline: id, rare_sum, rare_known and new_words.

    A training word counts as new in one of the documents that hold it, so that new_words
    adds up to the number of distinct rare training words.
    """

    def spread(batches):
        for batch in batches:
            for i, held_out, rare in zip(*(batch.column(c).to_pylist() for c in range(3))):
                h, n = np.unique(np.frombuffer(rare, np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(np.full(len(h), i)), pa.array(n.astype(np.int32)), pa.array(np.full(len(h), not held_out))], ["h", "id", "n", "train"])

    rows = encoded.filter(F.octet_length("rare") > 0).select("id", "held_out", "rare").mapInArrow(tidy(spread), "h long, id long, n int, train boolean")
    by = Window.partitionBy("h")
    c, first = F.sum(F.when(F.col("train"), F.col("n")).otherwise(0)).over(by), F.min(F.when(F.col("train"), F.col("id"))).over(by)
    rows = rows.select("id", "n", c.alias("c"), (F.col("id") == first).alias("new"))
    return materialize_table(rows.groupBy("id").agg(
        F.sum(F.col("n") * F.log10(F.col("c") + 0.5)).alias("rare_sum"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.count_if("new").alias("new_words"),
    ))


def _ids(batch: pa.RecordBatch, column: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All subword ids of a batch, each document closed by the end mark, and where documents begin."""
    parts = [np.append(np.frombuffer(x, np.uint32), np.uint32(end)) for x in batch.column(column).to_pylist()]
    return np.concatenate(parts) if parts else np.array([], np.uint32), np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)


def _small(batches, rows: int = 500):
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


def _word_topics(training: DataFrame, words: np.ndarray, end: int) -> np.ndarray:
    """A topic, such as a language, for each of the most frequent words, from how they share documents."""

    def together(batches):
        total = np.zeros((len(words), len(words)))
        for batch in _small(batches):
            h = _histograms(*_ids(batch, 0, end), words)
            h /= np.linalg.norm(h, axis=1, keepdims=True).clip(1)
            total += h.T @ h
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "x"])

    found = training.select("ids").mapInArrow(tidy(together), "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    m = np.zeros(len(words) ** 2)
    m[found["at"].to_numpy()] = found["x"].to_numpy()
    m = m.reshape(len(words), len(words))
    m /= np.sqrt(np.outer(m.diagonal(), m.diagonal())).clip(1e-9)
    # Each further topic starts from the word least tied to the earlier ones.
    seeds = [0]
    while len(seeds) < min(TOPICS, len(words)):
        seeds.append(int(m[seeds].max(axis=0).argmin()))
    return m[seeds].argmax(axis=0) if len(words) else np.array([], np.int64)


def _histograms(ids: np.ndarray, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often each document holds each of some ids (sorted)."""
    at = np.searchsorted(words, ids).clip(max=max(len(words) - 1, 0))
    hit = words[at] == ids if len(words) else np.zeros(len(ids), bool)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return np.bincount(row[hit] * len(words) + at[hit], minlength=(len(rows) - 1) * len(words)).reshape(len(rows) - 1, len(words)).astype(float)


def _subword_counts(training: DataFrame, size: int, words: np.ndarray, topics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of every id in the training documents, and the topic whose documents hold it most."""
    weight = np.eye(TOPICS)[topics]

    def count(batches):
        for batch in batches:
            for part in _small([batch], 2000):
                ids, rows = _ids(part, 0, size - 1)
                topic = (_histograms(ids, rows, words) @ weight).argmax(axis=1) if len(words) else np.zeros(len(rows) - 1, np.int64)
                u, c = np.unique(ids.astype(np.int64) * TOPICS + np.repeat(topic, np.diff(rows)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(c)], ["code", "n"])

    found = training.select("ids").mapInArrow(tidy(count), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = found.groupBy(F.expr("code div " + str(TOPICS)).alias("at")).agg(F.sum("n").alias("n"), F.max_by(F.col("code") % TOPICS, F.struct("n", "code")).alias("topic")).toArrow()
    counts, topic = np.zeros(size, np.int64), np.zeros(size, np.int64)
    counts[found["at"].to_numpy()], topic[found["at"].to_numpy()] = found["n"].to_numpy(), found["topic"].to_numpy()
    return counts, topic


def _train(training: DataFrame, classes: np.ndarray, class_counts: np.ndarray) -> AttentionModel:
    """Rounds of local training on every task's documents, averaged by tokens seen.

    An id's own embedding is averaged over the tasks that read the id often enough, by how often they did.
    """
    model, size = AttentionModel.initial(class_counts, classes), len(classes)
    for turn in range(ROUNDS):
        shared = training.sparkSession.sparkContext.broadcast(model.packed())

        def fit(batches):
            reuse_memory()
            own = AttentionModel.unpacked(*shared.value)

            def parts():
                for batch in _small(batches):
                    ids, rows = _ids(batch, 0, size - 1)
                    for windows, _, scored in windows_of(ids, rows, size, 128, turn, ROUNDS):
                        yield windows, scored.astype(np.float32)

            seen, times = own.fit(parts(), 0.01 / (1 + turn))
            if seen:
                read = np.flatnonzero(times >= LEAST_READ)
                flat = np.concatenate([own.p[k].ravel() for k in SHAPES]).reshape(-1, WIDTH)
                yield _rows(np.arange(len(flat)), np.full(len(flat), seen), flat)
                for i in range(0, len(read), 10_000):
                    at = read[i : i + 10_000]
                    yield _rows(SHARED_ROWS + at, times[at], own.p["own"][at])

        found = training.select("ids").mapInArrow(tidy(fit), "at long, n long, " + ", ".join(f"{x} float" for x in NUMBERS))
        mean = found.groupBy("at").agg(*((F.sum(F.col(x) * F.col("n").cast("double")) / F.sum("n")).cast("float").alias(x) for x in NUMBERS)).toArrow()
        if len(mean):
            rows = np.concatenate([np.zeros((SHARED_ROWS, WIDTH), np.float32), model.p["own"]])
            at = mean["at"].to_numpy()
            for i, x in enumerate(NUMBERS):
                rows[at, i] = mean[x].to_numpy()
            cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
            p = {k: v.reshape(s) for (k, s), v in zip(SHAPES.items(), np.split(rows[:SHARED_ROWS].ravel(), cuts))}
            model = AttentionModel(p | {"own": rows[SHARED_ROWS:]}, model.classes)
    return model


def _rows(at: np.ndarray, n: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    """Rows of parameters with their places and the number of tokens behind them."""
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(n), *(pa.array(c) for c in np.ascontiguousarray(x.T))], ["at", "n", *NUMBERS])


def score(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Scores documents (doc_id, text, held_out), learning from those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end mark), n_known (of them seen in
    training), train_tokens, base_score (words by their training frequency) and score (the
    model's), both as log10 probabilities of the whole text. NULL and empty texts are an end
    mark alone. Every input row gives one row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text")
    common = _common_words(docs.filter("not held_out"))
    common_counts = _count_common(docs.filter("not held_out"), common)
    encoded = _encode(docs, encoder, common, common_counts)
    training = encoded.filter("not held_out")
    rare = _rare_words(encoded)

    t = training.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    ends, train_tokens = t[0], t[1]
    distinct = int((common_counts > 0).sum()) + (rare.agg(F.sum("new_words")).first()[0] or 0) + (ends > 0)
    norm = float(np.log10(train_tokens + 0.5 * (distinct + 1)))

    vocabulary = encoder.encoding().n_vocab
    size = vocabulary + len(common) + 1
    frequent = np.sort(vocabulary + np.argsort(-common_counts, kind="stable")[:TOPIC_WORDS])
    counts, topic = _subword_counts(training, size, frequent, _word_topics(training, frequent, size - 1))
    classes = np.empty(size, np.int64)
    first = 0
    for ids, (alone, bands) in ((np.arange(vocabulary, size), WORD_CLASSES), (np.arange(vocabulary), SUBWORD_CLASSES)):
        ids = ids[np.argsort(-counts[ids], kind="stable")]
        classes[ids[:alone]] = first + np.arange(len(ids[:alone]))
        first += alone
        for t in range(TOPICS):
            own = ids[alone:][topic[ids[alone:]] == t]
            mass = np.cumsum(counts[own] + 0.5)
            if len(own):
                classes[own] = first + np.minimum((bands * mass / mass[-1]).astype(np.int64), bands - 1)
            first += bands
    class_counts = np.bincount(classes, counts + 0.5, CLASSES)
    within = np.log((counts + 0.5) / class_counts[classes])
    model = _train(training, classes, class_counts)
    shared = docs.sparkSession.sparkContext.broadcast((model.packed(), within.astype(np.float32)))

    @F.arrow_udf("double")
    def log_probability(texts: pa.Array) -> pa.Array:
        reuse_memory()
        packed, within = shared.value
        model, out = AttentionModel.unpacked(*packed), []
        for batch in _small([pa.RecordBatch.from_arrays([texts], ["ids"])], 200):
            ids, rows = _ids(batch, 0, size - 1)
            total = within[ids].astype(np.float64)
            for windows, at, scored in windows_of(ids, rows, size):
                total[at[scored]] += model.next_logs(windows)[scored.ravel()]
            sums = np.append(0, np.cumsum(total))
            out.append((sums[rows[1:]] - sums[rows[:-1]]) / np.log(10))
        del model
        release_memory()
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    end_log = float(np.log10(ends + 0.5))
    return encoded.withColumn("score", log_probability("ids")).drop("ids", "rare").join(rare, "id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).cast("long").alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + end_log - F.col("n_tokens") * norm).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model and baseline scores of the documents table; a fifth of the documents is held out."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))
    return score(read_table(spark, source_dir, "documents").withColumn("held_out", fold == 1), default_encoder())
