"""Decides which URLs to keep: by hand-written rules first, else by how the URL is spelled.

URLs that a rule decides teach two character models, one of accepted and one of rejected URLs.
Both are Markov models of variable order: the next character is predicted from the longest
context of up to ``ORDER`` characters that is frequent enough, smoothed towards shorter contexts.
A URL without a rule is accepted if the difference of its two log-likelihoods, divided by its
length, reaches a threshold that was calibrated on URLs kept back from training.

A model holds at most ``CONTEXTS`` contexts whatever it learns from, so it is broadcast. Scores
are whole millionths, so a score does not depend on the order in which it is summed up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize_table
from strata.sources.tables import read_table

ORDER = 4
CONTEXTS = 20_000
LEAST_SEEN = 20  # a context counts from so many occurrences
PRIOR = 4.0  # characters' worth of weight that the next shorter context has
MILLION = 1_000_000
# Characters told apart; digits are all read as 0 and any other character as ~. URLs end with $.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0-._~:/?#[]@!&'()*+,;=%$"
OTHER = r"[^a-z0\-._~:/?#\[\]@!&'()*+,;=%]"
BLOCK = 256  # long URLs are read in blocks of so many characters
FOLDS = 5  # one fold of the labelled URLs calibrates the threshold

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


@dataclass
class UrlModel:
    """Log-likelihood ratios by context, and the least mean ratio of an accepted URL."""

    ratios: DataFrame | None  # context string, ratios array<int> in ALPHABET order; None: nothing learnt
    threshold: float = 0.0


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(_col(url), F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a host."""
    return F.regexp_extract(F.coalesce(_col(url), F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matching_rule(host: Column, path: Column, rules) -> Column:
    """Number of the longest rule that fits (from 0), or NULL.

    A rule (verdict, "host/path") fits its host and all subdomains, if the path starts with the
    rule's. Of rules of one length the first wins.
    """
    found = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: (len(rules[i][1]), -i)):
        name, _, rest = rules[i][1].partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith("/" + rest)
        found = F.when(fits, i).otherwise(found)
    return found


def _spelling(url: Column) -> Column:
    """The URL as the models read it: without its scheme, in ``ALPHABET``, with an end mark."""
    text = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)\A.*?://", ""))
    return F.concat(F.regexp_replace(F.translate(text, "123456789", "000000000"), OTHER, "~"), F.lit("$"))


def _characters(urls: DataFrame, keep: list[str]) -> DataFrame:
    """A row for each character of ``_url`` with the characters before it: ``_before`` (``ORDER`` of them) and ``_at``."""
    # ^ fills the contexts at the beginning. Blocks keep the cost of reading long URLs in proportion to their length.
    padded = urls.select(*keep, F.concat(F.lit("^" * ORDER), _spelling(F.col("_url"))).alias("_text"))
    starts = F.sequence(F.lit(1), F.length("_text") - ORDER, F.lit(BLOCK))
    blocks = padded.select(*keep, "_text", F.explode(starts).alias("_start"))
    blocks = blocks.select(*keep, F.col("_text").substr(F.col("_start"), F.lit(BLOCK + ORDER)).alias("_block"))
    places = blocks.select(*keep, "_block", F.explode(F.sequence(F.lit(1), F.length("_block") - ORDER)).alias("_i"))
    return places.select(
        *keep,
        F.col("_block").substr(F.col("_i"), F.lit(ORDER)).alias("_before"),
        F.instr(F.lit(ALPHABET), F.col("_block").substr(F.col("_i") + ORDER, F.lit(1))).alias("_at"),
    )


def _ratios(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratios of accepted to rejected for every character after every frequent context."""
    seen = _characters(labelled, ["_accepted"]).groupBy("_before", "_at").agg(
        F.count_if("_accepted").alias("a"), F.count_if(~F.col("_accepted")).alias("r")
    )
    contexts = F.transform(F.sequence(F.lit(0), F.lit(ORDER)), lambda n: F.right(F.col("_before"), n))
    counts = seen.select(F.explode(contexts).alias("context"), "_at", "a", "r").groupBy("context", "_at").agg(F.sum("a").alias("a"), F.sum("r").alias("r"))

    def by_place(name: str) -> Column:
        found = F.map_from_entries(F.collect_list(F.struct("_at", name)))
        return F.transform(F.sequence(F.lit(1), F.lit(len(ALPHABET))), lambda i: F.coalesce(F.element_at(found, i), F.lit(0)).cast("double")).alias(name)

    frequent = counts.groupBy("context").agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"), by_place("a"), by_place("r"))
    n = F.col("all_a") + F.col("all_r")
    frequent = frequent.filter((n >= LEAST_SEEN) | (F.col("context") == ""))
    frequent = materialize_table(frequent.orderBy(n.desc(), F.length("context"), "context").limit(CONTEXTS))

    # Each context meets the counts of all its suffixes, from the empty one to itself.
    suffixes = F.transform(F.sequence(F.lit(0), F.length("context")), lambda n: F.right(F.col("context"), n))
    ends = frequent.select("context", F.explode(suffixes).alias("_suffix"))
    levels = ends.join(F.broadcast(frequent.withColumnRenamed("context", "_suffix")), "_suffix").groupBy("context").agg(
        F.sort_array(F.collect_list(F.struct(F.length("_suffix").alias("n"), "a", "r", "all_a", "all_r"))).alias("levels")
    )

    def smoothed(name: str) -> Column:
        def next_level(p: Column, level: Column) -> Column:
            return F.zip_with(level[name], p, lambda n, shorter: (n + PRIOR * shorter) / (level["all_" + name] + PRIOR))

        return F.aggregate("levels", F.array_repeat(F.lit(1.0 / len(ALPHABET)), len(ALPHABET)), next_level)

    both = F.zip_with(smoothed("a"), smoothed("r"), lambda a, r: F.round(F.log(a / r) * MILLION).cast("int"))
    return materialize_table(levels.select("context", both.alias("ratios")))


def _scored(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Adds ``score``, the mean log-likelihood ratio of the characters of ``_url``.

    The characters of a URL are summed up where they were read; one row for each URL is shuffled.
    """
    columns = urls.columns
    # A number of its own tells apart rows that are otherwise equal.
    places = _characters(urls.withColumn("_row", F.monotonically_increasing_id()), [*columns, "_row"])
    # Without a longer frequent context the characters' ratios on their own count.
    alone = ratios.filter("context = ''").first()
    found = F.array(*map(F.lit, alone.ratios))
    for n in range(1, ORDER + 1):
        of_length = ratios.filter(F.length("context") == n).select(F.col("context").alias(f"_c{n}"), F.col("ratios").alias(f"_r{n}"))
        places = places.join(F.broadcast(of_length), F.right("_before", F.lit(n)) == F.col(f"_c{n}"), "left")
        found = F.coalesce(F.col(f"_r{n}"), found)
    mean = F.sum(F.element_at(found, F.col("_at"))) / F.count(F.lit(1)) / MILLION
    return places.groupBy(*columns, "_row").agg(mean.alias("score")).drop("_row")


def train(labelled: DataFrame) -> UrlModel:
    """Learns from URLs (url, accepted); a fifth of them, chosen by a hash of the URL, sets the threshold.

    The threshold is the one with the highest mean of the shares of accepted and of rejected URLs
    that it judges rightly; among equals the middle one counts. Without examples of both kinds
    nothing is learnt and every URL is accepted.
    """
    rows = labelled.select(F.col("url").alias("_url"), F.col("accepted").alias("_accepted")).filter("_accepted is not null")
    kept_back = F.pmod(F.crc32(F.coalesce("_url", F.lit("")).cast("binary")), F.lit(FOLDS)) == 0
    taught = rows.filter(~kept_back)
    if taught.agg(F.count_distinct("_accepted")).first()[0] < 2:
        return UrlModel(None)
    ratios = _ratios(taught)
    # Scores in steps of a hundredth; the logarithms' bounds limit their number.
    steps = _scored(rows.filter(kept_back), ratios).groupBy(F.floor(F.col("score") * 100).alias("step")).agg(
        F.count_if("_accepted").alias("a"), F.count_if(~F.col("_accepted")).alias("r")
    )
    everything, below = Window.partitionBy(), Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    right = (F.sum("a").over(everything) - F.coalesce(F.sum("a").over(below), F.lit(0))) / F.sum("a").over(everything)
    right += F.coalesce(F.sum("r").over(below), F.lit(0)) / F.sum("r").over(everything)
    usable = steps.withColumn("both", (F.sum("a").over(everything) > 0) & (F.sum("r").over(everything) > 0))
    best = usable.filter("both").withColumn("right", F.round(right, 9)).groupBy("right").agg(F.median("step").alias("step")).orderBy(F.desc("right")).first()
    return UrlModel(ratios, float(best.step) / 100 if best else 0.0)


def judge(pages: DataFrame, rules=RULES, model: UrlModel | None = None) -> DataFrame:
    """Adds host, path, rule (NULL if none fits), verdict ("allow" or "block") and score to rows with a ``url``.

    Without a ``model``, one is learnt from the URLs of ``pages`` that a rule decides. URLs without
    ``://``, NULL and empty ones have an empty host and path and fit no rule; the model judges what
    text they have. Every row gives one row. Columns of the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "score")
    rows = pages.drop(*added).withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    number = matching_rule(F.col("host"), F.col("path"), rules)
    texts, verdicts = (F.array(*(F.lit(r[i]) for r in rules)) if rules else F.array().cast("array<string>") for i in (1, 0))
    rows = rows.withColumn("_rule", number)
    rows = rows.withColumn("rule", F.get(texts, F.col("_rule"))).withColumn("verdict", F.get(verdicts, F.col("_rule"))).drop("_rule")
    if model is None:
        model = train(rows.filter("rule is not null").select("url", (F.col("verdict") == "allow").alias("accepted")))
    decided = rows.filter("rule is not null").withColumn("score", F.lit(None).cast("double"))
    open_ = rows.filter("rule is null")
    if model.ratios is None:
        return decided.unionByName(open_.withColumn("verdict", F.lit("allow")).withColumn("score", F.lit(None).cast("double")))
    scored = _scored(open_.withColumn("_url", F.col("url")), model.ratios).drop("_url")
    return decided.unionByName(scored.withColumn("verdict", F.when(F.col("score") >= model.threshold, "allow").otherwise("block")))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every URL of the pages table."""
    return judge(read_table(spark, source_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
