"""Corpus operators against brute-force versions and exact round trips.

All texts are made up for these tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, fingerprints, language_model, licenses, near_duplicates, packing, repeats, tokens, toxicity, warc

SCHEMA = "doc_id long, text string, score double, n int"  # two columns whose names operators use themselves


def made_up_documents(n: int = 60) -> list[tuple]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeimnorstu") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 120))) for _ in range(n)]
    texts[10] = texts[3]
    texts[11] = texts[4].replace(" ", "  ", 1) + " more"
    texts[12] = texts[5][:150] + " étranger " + texts[6][:200]
    texts[13] = "word " * 3000
    rows = [(i, t, 0.5, 1) for i, t in enumerate(texts)]
    # Empty, missing, short and repeated rows.
    return rows + [(n, "", None, None), (n + 1, None, 0.1, 2), (n + 2, "One", 0.1, 2), rows[7], (None, "no id here", None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_a_byte_by_byte_search(docs, no_docs):
    rows = {r.doc_id: r for r in docs.collect() if r.doc_id is not None}
    got = {r.doc_id: r for r in repeats.removal_report(docs).collect()}
    # The row without an id comes first and is too short to repeat anything.
    seen: set = set()
    for i in sorted(rows):
        data = (rows[i].text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(got[i])[1:] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert repeats.removal_report(no_docs).count() == 0
    assert repeats.without_repeats(docs).columns == docs.columns


def test_texts_that_lose_nothing_are_not_sent_to_python(docs):
    plan = repeats.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    sent = re.search(r"kept\((.*?), _runs", plan)[1]
    assert re.match(r"CASE WHEN isnotnull\(_runs#\d+\) THEN text#\d+ END", sent)


def pairwise_groups(docs):
    """(doc_id, n_shingles, component_id) found by comparing every pair of documents."""
    sets = {}
    for r in docs.filter("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def test_near_duplicate_groups_match_pairwise_comparison(docs, no_docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert got == pairwise_groups(docs)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_near_copies_with_different_edits_match_pairwise_comparison(spark):
    # Made-up copies of one text with up to four words replaced; many pairs are not similar themselves.
    draw, rows = random.Random(3), []
    for i in range(150):
        words = [f"w{k}" for k in range(80)]
        for k in draw.sample(range(80), draw.randrange(5)):
            words[k] = f"x{draw.randrange(12)}"
        rows.append((i, " ".join(words[: draw.choice((80, 70, 60))])))
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(copies).collect()} == pairwise_groups(copies)


def test_packed_pieces_cover_every_document_once(docs, no_docs):
    rows = packing.pack(docs, (64, 128, 256)).collect()
    held: dict = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append(r)
    for pieces in held.values():
        size = sum(p.piece_tokens for p in pieces)
        assert size <= pieces[0].capacity == next(c for c in (64, 128, 256) if c >= size)
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.piece_tokens
    assert sum(r.piece_tokens for r in rows) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
    assert packing.pack(no_docs).count() == 0


def test_sequences_can_be_built_from_the_last_pipeline_stage(spark, docs, no_docs):
    import corpus_pipeline

    # A text over several pieces, and one that fills its piece exactly, so that the end mark stands alone.
    long = spark.createDataFrame([(70, "é1234567" * 9000, 0.0, 1), (71, "x" * 32768, 0.0, 1), (71, "y" * 32768, 0.0, 1)], docs.schema)
    given = docs.union(long)
    rows = corpus_pipeline.pack_sequences(spark, given, "").collect()
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        whole = sequences.setdefault(r.sequence_id, bytearray())
        assert len(whole) == r.offset
        whole += bytes(r.content) + b"\0" * (r.piece_tokens - len(r.content))
    pieces = sorted(((r.doc_id or -1, r.piece, bytes(r.content)) for r in rows))
    expected = []
    for r in given.collect():
        data = (r.text or "").encode()
        expected += [(r.doc_id or -1, i // 32768, data[i : i + 32768]) for i in range(0, len(data) + 1, 32768)]
    assert pieces == sorted(expected)
    assert sum(map(len, sequences.values())) == sum(len((r.text or "").encode()) + 1 for r in given.collect())
    assert corpus_pipeline.pack_sequences(spark, no_docs, "").count() == 0


def test_archive_returns_every_page(spark, scratch):
    long = "<p>é" + "x\r\n\r\n" * 60
    pages = [(3, "http://a", long), (1, "http://b c", long), (2, None, "short"), (4, "u", "short"), (5, "u", None), (1, "http://b c", long), (None, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.read_records(spark, warc.write_archive(df, f"{scratch}/archive-{random.random()}"))
    got = warc.restore_pages(archive).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.page_id, bytes(r.payload).decode()) for r in got), key=key) == sorted(((p[0], p[2] or "") for p in pages), key=key)
    assert [(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"].count((3, 1)) == 1
    assert sum(r.record_type == "response" for r in got) == 4


def test_licence_notices_and_texts_are_found(spark, no_docs):
    texts = ["Some words.\nReleased under the MIT license\nmore", licenses.TEXTS["ISC"], "license to drive a car in town", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.scan(df).collect()} == {(0, "MIT"), (1, "ISC")}
    assert licenses.scan(no_docs).count() == 0


def test_licence_texts_are_found_inside_longer_documents(spark):
    # Made-up surroundings; every licence text is spread over paragraphs by its sentences.
    around = "A tool for gardens.\n\nIt counts the plants of a bed.\n\n{}\n\nWater them often.\n\nThat is all."
    names = sorted(licenses.TEXTS)
    texts = [around.format(re.sub(r"(?<=[.:]) (?=[A-Z])", "\n\n", licenses.TEXTS[n].replace("\n", " "))) for n in names]
    texts += ["Copyright 2024 Foo. Released under the MIT License. Have fun.", around.format("Nothing to see.")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in licenses.scan(df).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert {n: found.get(i) for i, n in enumerate(names)} == {n: {n} for n in names}
    assert found[len(names)] == {"MIT"} and len(names) + 1 not in found


def test_short_texts_keep_anchors_in_their_unchanged_half(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh ijklmn op") for _ in range(draw.randint(24, 900))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints.edit_report(df).collect()
    assert sum(r.near_edited > 0 for r in rows) >= 0.97 * len(rows)
    assert sum(r.near_next > 0.1 for r in rows) <= 0.03 * len(rows)


def test_fingerprints_follow_the_next_document(docs, no_docs):
    rows = sorted(((r.doc_id if r.doc_id is not None else -1), r.text or "") for r in docs.collect())
    expected = []
    for i, (_, text) in enumerate(rows):
        half = len(text) // 2
        expected.append(hashlib.sha256((text[: len(text) - half] + rows[(i + 1) % len(rows)][1][:half]).encode()).hexdigest())
    got = fingerprints.edit_report(docs).collect()
    assert sorted(r.edited_sha256 for r in got) == sorted(expected)
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[3] == prints[10] and prints[3] != prints[4]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprints.edit_report(no_docs).count() == 0


def test_context_limits_match_sums_over_documents(spark):
    lengths = [0, 3, 3, 5000, 9000, 9000, 12]
    histogram = tokens.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in tokens.context_limits(histogram).collect():
        assert r.documents_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
    assert {r.max_tokens: r.tokens_lost for r in tokens.at_limits(histogram, [10, 10000]).collect()} == {10: 2 + 4990 + 2 * 8990, 10000: 0}


def test_disguised_words_are_restored_and_scored(spark):
    restore = toxicity.Restorer(toxicity.trigrams(["idiot", "idiot", "stupid", "other", "words"] * 50))
    assert [toxicity.restored(w, restore) for w in ("1d10t", "i.d.i.o.t", "idiooot", "words!!")] == ["idiot", "idiot", "idiot", "words"]
    assert "idiot" in toxicity.distinct_words("you i d i o t there")
    rows = [(i, f"plain words number {i % 7} " + ("you idiot" if i % 4 == 0 else "you friend"), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.drop("text"))
    bad, good, empty = model.probability(model.evidence(["an 1d10t", "a friend", None]))
    assert bad > 0.5 > max(good, empty)


def test_toxicity_brings_labels_to_the_texts_without_a_shuffle_of_texts(spark):
    df = spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(50)], "doc_id long, text string, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = toxicity.labelled_texts(df.drop("toxic"), df.drop("text"))
        assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == df.filter(toxicity.fold() != 0).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_disguised_words_are_spelled_once(monkeypatch):
    restore = toxicity.Restorer(toxicity.trigrams(["idiot", "words"]))
    assert restore("1d10t") == restore("1d10t") == "idiot"
    monkeypatch.setattr(restore.spelled, "f", lambda word: 1 / 0)
    assert restore("1d10t") == "idiot"


def test_toxicity_learns_from_every_labelled_document_outside_the_held_out_fold(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("hello").alias("text"))
    model = toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert model.grams["^^h"] == docs.count()


def test_letters_are_learnt_from_documents_without_a_label(spark):
    docs = spark.createDataFrame([(i, "Hello hello you2 friend") for i in range(100)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert model.grams["^^h"] == model.grams["^^f"] == 100
    assert "^^y" not in model.grams


def test_symbols_at_word_ends_doubled_letters_and_spaced_letters_are_read(spark):
    restore = toxicity.Restorer(toxicity.trigrams(["ass", "shit", "stupid", "moron", "other", "words"] * 50))
    disguised = ("a$$", "@$$", "shi+", "stuupid", "mooron", "(words)")
    assert [toxicity.restored(w, restore) for w in disguised] == ["ass", "ass", "shit", "stupid", "moron", "words"]
    assert "boob" in toxicity.distinct_words("b o o b")
    assert "дурак" in toxicity.distinct_words("ты д у р а к")
    assert toxicity.distinct_words("a b c word") == {"a", "b", "c", "word"}
    # Made-up weights: a word spelled with a doubled letter keeps its own reading.
    model = toxicity.ToxicityModel(restore.counts, {"boob": 3.0, "shit": 2.0})
    assert model.evidence(["b o o b", "shi+ happens", "other words"]).tolist() == [[3.0, 0.0], [2.0, 0.0], [0.0, 0.0]]


def test_short_and_paraphrased_benchmark_items_are_found(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdeimnorstu") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    words = lambda n: [vocabulary[int(3000 ** draw.random()) - 1] for _ in range(n)]
    items = [words(5 + i % 20) for i in range(200)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")

    def found(passages):
        rows = [(i, " ".join([*words(60), *p, *words(60)])) for i, p in enumerate(passages)]
        hits = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
        return sum(r.doc_id == r.item_id for r in hits) / len(items), sum(r.doc_id != r.item_id for r in hits)

    exact, other = found(items)
    # One word in eight gives way to another.
    loose, _ = found([[w if draw.random() > 0.125 else draw.choice(vocabulary) for w in p] for p in items])
    clean, wrong = found([words(20) for _ in items])
    print(exact, other, loose, clean, wrong)
    assert exact >= 0.98 and loose >= 0.75 and clean == 0 and other + wrong <= 2


def test_benchmark_items_are_found_with_words_missing(spark, docs, no_docs):
    items = [(r.doc_id, " ".join(r.text.split()[:18])) for r in docs.filter("doc_id between 20 and 24").collect()]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(i, i) for i, _ in items}
    assert decontaminate.keep_unseen(docs, benchmark).count() == docs.count() - len(items)
    assert decontaminate.contaminated(no_docs, benchmark).count() == 0


def test_attention_gradients_match_finite_differences():
    import numpy as np

    rng = np.random.default_rng(1)
    model = language_model.AttentionModel.initial(np.ones(language_model.CLASSES))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    windows = rng.integers(0, language_model.CLASSES, (3, 2 * language_model.STEP))
    scored = np.ones((3, language_model.STEP))

    def loss():
        logits = model.forward(windows)[0]
        return -logits[np.arange(len(logits)), windows[:, language_model.STEP :].ravel()].mean()

    gradients = model.gradients(windows, scored)
    for name in ("query", "key", "value", "out", "near"):
        at = tuple(0 for _ in model.p[name].shape)
        model.p[name][at] += 1e-4
        high = loss()
        model.p[name][at] -= 2e-4
        low = loss()
        model.p[name][at] += 1e-4
        assert abs((high - low) / 2e-4 - gradients[name][at]) < 1e-3 * max(1, abs(gradients[name][at]))


def test_common_words_have_one_id_and_rare_words_are_spelled():
    import numpy as np

    hit = np.array([True, False, False, True, False])
    ids, stop = language_model._spelled(np.array([100, 101]), hit, [[7, 8, 9], [], [5]], np.array([0, 1, 0]))
    assert ids.tolist() == [100, 7, 8, 9, 101, 7, 8, 9]
    assert stop.tolist() == [0, 1, 4, 4, 5, 8]
    ids, stop = language_model._spelled(np.array([], np.int64), np.array([], bool), [], np.array([], np.int64))
    assert ids.tolist() == [] and stop.tolist() == [0]


def test_language_model_learns_from_every_training_document(spark):
    import numpy as np

    classes = np.arange(40) % 4
    untrained = language_model.AttentionModel.initial(np.ones(language_model.CLASSES)).p
    for i in range(4):
        ids = np.array([3, 1, 4, 1, 5, 9, 2, 6] * 4, np.uint32).tobytes()
        model = language_model._train(spark.createDataFrame([(i, ids)], "id long, ids binary"), classes, np.ones(language_model.CLASSES))
        assert not np.array_equal(model.p["bias"], untrained["bias"])


def test_order_of_any_two_words_changes_the_score(spark, docs):
    known = docs.filter("doc_id < 60").selectExpr("doc_id", "text", "false AS held_out")
    words = list(dict.fromkeys(known.filter("doc_id = 20").first().text.split()))[:20]
    swapped = [words]
    for a in range(len(words)):
        for b in range(a):
            swapped.append([words[b] if i == a else words[a] if i == b else w for i, w in enumerate(words)])
    asked = spark.createDataFrame([(100 + i, " ".join(w), True) for i, w in enumerate(swapped)], "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in language_model.score(known.union(asked), tokens.default_encoder()).filter("held_out").collect()}
    assert len(scores) == len(swapped)
    assert all(abs(scores[100 + i] - scores[100]) > 1e-9 for i in range(1, len(swapped)))
