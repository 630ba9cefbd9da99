"""Toxicity scores that see through disguised words.

Writers hide insults as ``1d10t``, ``i.d.i.o.t`` or ``idiooot``. Each disguised word is read
as the output of a noisy channel: its characters span a lattice of the letters they may stand
for, or nothing, and the likeliest path under a character language model is the restored
word. Words with a doubled letter or a symbol at an end may be spelled so on purpose, so they are
read as written too. These readings and their beginnings are then scored by how strongly labelled documents
tie them to toxicity, and a logistic model turns a document's strongest words into a
probability.

The language model needs no labels and counts the words of all documents. The word scores and the
logistic model are fitted on all labelled documents outside the held-out fold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.workers import release_memory, tidy
from strata.operators.joins import broadcast_if_small
from strata.session import materialize_table
from strata.sources.tables import read_table

MIN_DOCUMENTS = 3
# Letters that a character may stand for, beside itself.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
AS_LETTER, DROPPED, REPEAT_DROPPED = math.log(0.6), math.log(0.2), math.log(0.5)
EDGES = ".,;:!?\"'()[]{}<>*&%#$-_~`/\\|+="
PLAIN = re.compile(r"[^\W\d_]+\Z")
DOUBLE = re.compile(r"(.)\1")
# Edge characters that stand for no letter.
PUNCTUATION = "".join(c for c in EDGES if c not in LEET)
# Four or more single characters with spaces between them.
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S){3,}(?!\S)")
HELD_WORDS = 100_000
# Counts that a task holds before it hands them on.
HELD_COUNTS = 500_000
# Texts whose words are told apart at once.
COUNTED_TEXTS = 500
# Labelled documents, some 60 bytes each, that are sent to every executor.
BROADCAST_LABELS = 2_000_000


class Memory(dict):
    """Remembers a function's results, up to ``HELD_WORDS`` of them at a time."""

    def __init__(self, f):
        super().__init__()
        self.f = f

    def __missing__(self, key):
        if len(self) >= HELD_WORDS:
            self.clear()
        value = self[key] = self.f(key)
        return value


class Restorer:
    """Finds the likeliest plain spelling of a disguised word under a character trigram model."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.before: Counter = Counter()
        for gram, n in counts.items():
            self.before[gram[:2]] += n
        self.costs, self.spelled = Memory(self.cost), Memory(self.spell)

    def cost(self, gram: str) -> float:
        return math.log((self.counts.get(gram, 0) + 0.05) / (self.before.get(gram[:2], 0) + 2.0))

    def __call__(self, word: str) -> str:
        return self.spelled[word]

    def spell(self, word: str) -> str:
        """Viterbi over states of the last two letters; the work grows with the word's length."""
        costs = self.costs
        paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
        best: dict[str, tuple[float, tuple | None]]
        previous = ""
        for c in word:
            if c.isalpha() and c != previous:
                # A letter that repeats no other stands for itself alone.
                best = {}
                for state, (score, path) in paths.items():
                    to, total = state[1] + c, score + costs[state + c]
                    if to not in best or total > best[to][0]:
                        best[to] = (total, (path, c))
                previous, paths = c, best
                continue
            steps = [(x, AS_LETTER) for x in LEET.get(c, "")]
            if c.isalpha():
                steps.append((c, 0.0))
                if c == previous:
                    steps.append(("", REPEAT_DROPPED))
            else:
                steps.append(("", DROPPED))
            previous = c
            best = {}
            for state, (score, path) in paths.items():
                for letter, cost in steps:
                    to = state[1] + letter if letter else state
                    total = score + cost + (costs[state + letter] if letter else 0.0)
                    if to not in best or total > best[to][0]:
                        best[to] = (total, (path, letter) if letter else path)
            paths = best
        path = max((score + costs[state + "$"], state, path) for state, (score, path) in paths.items())[2]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))


def one_by_one(texts: pa.Array):
    """The texts as Python strings, of which only one is held at a time."""
    return (text.as_py() for text in texts)


def trigrams(words) -> Counter:
    out: Counter = Counter()
    for w in words:
        w = f"^^{w}$"
        out.update(w[i : i + 3] for i in range(len(w) - 2))
    return out


def plain_trigrams(texts: pa.Array) -> dict[str, int]:
    """Trigrams of the lower-case words made of letters alone; a word counts once for each text that holds it."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = split.flatten().dictionary_encode()
    size = len(words.dictionary)
    plain = pc.utf8_is_alpha(words.dictionary)
    if not pc.any(plain).as_py():
        return {}
    # Word by text, so that equal words of a text stand together.
    held = np.sort(pc.list_parent_indices(split).to_numpy().astype(np.int64) * size + words.indices.to_numpy())
    n = np.bincount(held[np.append(True, held[1:] != held[:-1])] % size, minlength=size)
    n = n[plain.to_numpy(zero_copy_only=False)]
    kept = words.dictionary.filter(plain)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), "$^^")[0].as_py()
    letters = np.frombuffer(f"^^{joined}$".encode("utf-32-le"), np.uint32)
    end = letters == ord("$")
    whole = np.flatnonzero(~(end[:-2] | end[1:-1]))
    times = n[np.cumsum(end)[whole]]
    a, b, c = (letters[whole + i].astype(np.int64) for i in range(3))
    grams = pa.array(a << 42 | b << 21 | c).dictionary_encode()
    codes = grams.dictionary.to_numpy()[:, None] >> np.array([42, 21, 0]) & 0x1FFFFF
    found = codes.astype(np.uint32).view("<U3").ravel()
    return dict(zip(found.tolist(), np.bincount(grams.indices.to_numpy(), times).astype(np.int64).tolist()))


def restored(word: str, restore: Restorer) -> str:
    """A lower-case word without its disguise and its punctuation; empty if nothing is left."""
    bare = word.strip(PUNCTUATION)
    if PLAIN.match(bare) and not DOUBLE.search(bare):
        return bare
    # Figures alone are numbers.
    if not any(c.isalpha() or c in LEET and not c.isdigit() for c in bare):
        return ""
    return restore(bare)


def readings(word: str, restore: Restorer) -> set[str]:
    """The restored word and, if it is made of letters, the word as written."""
    if word.isalpha() and not DOUBLE.search(word):
        return {word}
    bare = word.strip(EDGES)
    return {restored(word, restore), bare} if PLAIN.match(bare) else {restored(word, restore)}


def distinct_words(text: str) -> set[str]:
    """The distinct lower-case words of a text, and those written with spaces between their letters."""
    text = text.lower()
    return set(text.split()) | {"".join(run.split()) for run in SPACED.findall(text)}


def features(word: str) -> list[str]:
    """The word and its beginnings of up to four, five and six letters, which inflected forms share."""
    return [word, word[:4] + "*", word[:5] + "*", word[:6] + "*"]


@dataclass
class ToxicityModel:
    grams: dict[str, int] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)
    # Intercept, strongest word, second strongest word.
    logistic: tuple[float, float, float] = (-6.0, 0.0, 0.0)
    # Weights of the words read so far; never sent along with the model.
    known: Memory | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": None}

    def remember(self) -> Memory:
        restore, weigh = Restorer(self.grams), self.weights.get

        def strongest(word: str) -> float:
            return max([weigh(f, 0.0) for w in readings(word, restore) for f in features(w)])

        return Memory(strongest)

    def evidence(self, texts) -> np.ndarray:
        """For each text the weights of its two strongest words; 0 where there is none."""
        if self.known is None:
            self.known = self.remember()
        out = []
        for text in texts:
            found = [x for x in map(self.known.__getitem__, distinct_words(text or "")) if x]
            out.append(([0.0, 0.0] + sorted(found))[:-3:-1])
        return np.array(out).reshape(-1, 2)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        a, b, c = self.logistic
        return 1 / (1 + np.exp(-np.clip(a + evidence @ np.array([b, c]), -30, 30)))


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4, from the CRC-32 of the id as text; 0 for a missing id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(5)).cast("int")


def fit_logistic(rows: DataFrame, ridge: float = 1.0) -> tuple[float, float, float]:
    """Ridge-regularised logistic regression of ``y`` on ``a`` and ``b`` over rows that count ``n`` times.

    Newton's method: each step needs only the sums of the gradient and of the curvature. The first
    weight is the intercept.
    """
    w, penalty = np.zeros(3), np.diag([1e-3, ridge, ridge])
    x = [F.lit(1.0), F.col("a"), F.col("b")]
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    for _ in range(30):
        z = sum((c * float(v) for c, v in zip(x, w)), F.lit(0.0))
        p = 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))))
        scored = rows.withColumn("p", p)
        miss, bend = F.col("n") * (F.col("p") - F.col("y")), F.col("n") * F.col("p") * (1 - F.col("p"))
        sums = scored.agg(*[F.sum(miss * c) for c in x], *[F.sum(bend * x[i] * x[j]) for i, j in pairs]).first()
        curve = np.zeros((3, 3))
        for (i, j), v in zip(pairs, sums[3:]):
            curve[i, j] = curve[j, i] = v
        step = np.linalg.solve(curve + penalty, np.array(sums[:3]) + penalty @ w)
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(float(v) for v in w)


def in_parts(total: Counter, limit: int = 0):
    """Hands on the counts and forgets them once there are more than ``limit``."""
    if len(total) > limit:
        keys, values = pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())
        total.clear()
        yield keys, values


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents outside the held-out fold: doc_id, text, toxic and whether they are of the first half.

    Labels are far smaller than texts: up to ``BROADCAST_LABELS`` of them go to the texts, which then need no shuffle.
    """
    labelled = (
        labels.filter((fold() != 0) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", "text").filter((fold() != 0) & F.col("text").isNotNull())
    joined = texts.join(broadcast_if_small(labelled, BROADCAST_LABELS), "doc_id")
    return joined.withColumn("first", F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(2)) == 0)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the character model on all documents, the rest on all that are labelled outside the held-out fold.

    One half of those gives the word scores, the other the logistic model, which so learns how
    strong the scores are in documents that they do not stem from. A
    document labelled more than once counts as toxic if any label says so. Without labels of
    both kinds every score is near 0.
    """
    spark = docs.sparkSession
    texts = materialize_table(labelled_texts(docs, labels))
    first, second = texts.filter("first"), texts.filter("not first")

    def count_grams(batches):
        total: Counter = Counter()
        for batch in batches:
            for start in range(0, len(batch), COUNTED_TEXTS):
                total.update(plain_trigrams(batch.column(0).slice(start, COUNTED_TEXTS)))
                for grams, n in in_parts(total, HELD_COUNTS):
                    yield pa.RecordBatch.from_pydict({"gram": grams, "n": n})
        for grams, n in in_parts(total):
            yield pa.RecordBatch.from_pydict({"gram": grams, "n": n})

    every = docs.select("text").filter(F.col("text").isNotNull())
    grams = every.mapInArrow(tidy(count_grams), "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = {r.gram: r.n for r in grams.filter("n > 2").collect()}
    shared = spark.sparkContext.broadcast(grams)

    size = first.agg(F.count("*").alias("n"), F.sum(F.sign("toxic")).alias("t")).first()
    toxic, clean = int(size.t or 0), size.n - int(size.t or 0)
    if not toxic or not clean:
        return ToxicityModel(grams)

    def count_documents(batches):
        """Counts the documents that hold a feature."""
        restore, total = Restorer(shared.value), Counter()
        known = Memory(lambda word: [f for w in readings(word, restore) for f in features(w)])
        for batch in batches:
            for text in one_by_one(batch.column(0)):
                total.update({f for w in distinct_words(text) for f in known[w]})
                for found, n in in_parts(total, HELD_COUNTS):
                    yield pa.RecordBatch.from_pydict({"feature": found, "n": n})
        for found, n in in_parts(total):
            yield pa.RecordBatch.from_pydict({"feature": found, "n": n})

    def counted(texts: DataFrame, name: str) -> DataFrame:
        found = texts.select("text").mapInArrow(tidy(count_documents), "feature string, n long")
        return found.groupBy("feature").agg(F.sum("n").alias(name))

    in_toxic = counted(first.filter("toxic > 0"), "t").filter(F.col("t") >= MIN_DOCUMENTS)
    both = in_toxic.join(counted(first.filter("toxic <= 0"), "c"), "feature", "left").fillna(0, ["c"])
    # Shares of both kinds of document that hold the feature, drawn towards each other.
    ratio = (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5 + 0.5 * clean / toxic) / (clean + 1))
    weights = {r.feature: math.log(r.ratio) for r in both.select("feature", ratio.alias("ratio")).filter(F.log("ratio") > 0.5).collect()}
    model = ToxicityModel(grams, weights)
    evidence = second.select((F.col("toxic") > 0).cast("double").alias("y"), evidence_of(spark, model)("text").alias("e"))
    rest = materialize_table(evidence.groupBy("y", F.col("e")[0].alias("a"), F.col("e")[1].alias("b")).agg(F.count("*").alias("n")))
    if rest.select("y").distinct().count() == 2:
        model.logistic = fit_logistic(rest)
    return model


def evidence_of(spark: SparkSession, model: ToxicityModel):
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def evidence(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.evidence(one_by_one(text)).tolist(), pa.list_(pa.float64()))

    return evidence


def toxicity_of(spark: SparkSession, model: ToxicityModel):
    """A column function: the probability that a text is toxic. NULL and empty texts get the base score."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        found = shared.value.evidence(one_by_one(text))
        release_memory()
        return pa.array(shared.value.probability(found))

    return score


def keep_harmless(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    return docs.filter(toxicity_of(docs.sparkSession, model)("text") < threshold)


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of the training."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs, read_table(spark, source_dir, "labels"))
    out = docs.select("doc_id", (fold() == 0).alias("held_out"), toxicity_of(spark, model)("text").alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
