"""URL filtering: rules, the character models against a plain version, and accuracy on unseen URLs.

All URLs are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import urls


def made_up(n: int, seed: int):
    draw = random.Random(seed)
    good, bad = ["guide", "docs", "manual", "history", "science"], ["casino", "win-cash", "pills", "xxx-free", "bonus"]
    for i in range(n):
        accepted = draw.random() < 0.6
        word = draw.choice(good if accepted else bad)
        yield f"https://{word}{draw.randrange(99)}.example/{draw.choice(good if accepted else bad)}/{draw.randrange(10**6)}", accepted


def test_hosts_paths_and_rules(spark):
    cases = [
        ("http://WWW.Example.com/de/1?x=/en/", "www.example.com", "/de/1", "example.com/de/", "block"),
        ("https://a.example.net/en/x#y", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://a.org/fr/?q", "a.org", "/fr/", "org/fr/", "allow"),
        ("http://a.org/FR/", "a.org", "/FR/", None, None),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, None),
        ("http://x.net", "x.net", "", None, None),
        ("http://x.com?u=http://y.net/", "x.com", "", None, None),
        ("no scheme.net/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    rows = spark.createDataFrame([(i, c[0], "taken") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge(rows).collect()}
    assert len(got) == len(cases)
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def plain_scores(taught, asked):
    """The model in plain Python: mean log-likelihood ratio of every URL."""
    def spelled(u):
        text = re.sub(r"[^a-z0\-._~:/?#\[\]@!&'()*+,;=%]", "~", re.sub("[1-9]", "0", u.split("://", 1)[-1].lower()))
        return "^" * urls.ORDER + text + "$"

    counts = {True: Counter(), False: Counter()}
    for u, accepted in taught:
        s = spelled(u)
        for i in range(urls.ORDER, len(s)):
            for n in range(urls.ORDER + 1):
                counts[accepted][s[i - n : i], s[i]] += 1
    totals = {k: Counter() for k in counts}
    for k, c in counts.items():
        for (context, _), n in c.items():
            totals[k][context] += n

    def p(k, context, char):
        shorter = p(k, context[1:], char) if context else 1 / len(urls.ALPHABET)
        return (counts[k][context, char] + urls.PRIOR * shorter) / (totals[k][context] + urls.PRIOR)

    for u in asked:
        s, total = spelled(u), 0
        for i in range(urls.ORDER, len(s)):
            context = next(s[i - n : i] for n in range(urls.ORDER, -1, -1) if not n or totals[True][s[i - n : i]] + totals[False][s[i - n : i]] >= urls.LEAST_SEEN)
            total += math.log(p(True, context, s[i]) / p(False, context, s[i]))
        yield total / (len(s) - urls.ORDER)


def test_scores_match_a_plain_model(spark):
    taught = list(made_up(300, 1))
    asked = ["https://docs1.example/guide/5", "x", "HTTP://Casino.example/" + "win-cash/" * 60 + "é^$"]
    ratios = urls._ratios(spark.createDataFrame(taught, "_url string, _accepted boolean"))
    got = {r._url: r.score for r in urls._scored(spark.createDataFrame([(u,) for u in asked], "_url string"), ratios).collect()}
    for u, want in zip(asked, plain_scores(taught, asked)):
        assert got[u] == pytest.approx(want, abs=1e-5)


def test_unseen_urls_are_judged_rightly(spark):
    model = urls.train(spark.createDataFrame(list(made_up(1500, 2)), "url string, accepted boolean"))
    unseen = list(made_up(300, 3))
    rows = spark.createDataFrame([(u, a) for u, a in unseen] + [unseen[0]], "url string, accepted boolean")
    got = urls.judge(rows, rules=(), model=model).collect()
    assert len(got) == 301
    assert sum((r.verdict == "allow") == r.accepted for r in got) >= 0.98 * len(got)


def test_without_examples_of_both_kinds_everything_is_accepted(spark):
    rows = spark.createDataFrame([("http://a.net/",), ("http://b.com/",)], "url string")
    assert {r.url: r.verdict for r in urls.judge(rows).collect()} == {"http://a.net/": "block", "http://b.com/": "allow"}
    assert urls.judge(rows.limit(0)).count() == 0
