"""URL filtering by fixed rules, and by rules mined from labelled pages.

Fixed rules name a host and the start of a path, and decide first. For all other
URLs, FP-growth finds the combinations of URL tokens that enough bad pages share.
The support is a number of pages, so a bad site is found however large the table
is. Combinations that few good pages have become rules, which are looked up by their
rarest token.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CONFIDENCE = 0.8
# A combination seen on fewer bad pages may be chance.
MIN_PAGES = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct labels of the host and segments of the path."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    segments = F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda t: F.length(t) > 5))


def _matches(urls: DataFrame, combinations: DataFrame) -> DataFrame:
    """Each row of ``urls`` with each combination whose items are all among its own, ``found``."""
    return (urls.withColumn("key", F.explode("found")).join(combinations, "key")
            .filter(F.size(F.array_except("items", "found")) == 0))


def with_items(urls: DataFrame, items: DataFrame, by: list[str]) -> DataFrame:
    """``by`` columns of ``urls`` and the set ``found`` of items that their ``tokens`` stand for."""
    return (urls.select(*by, F.explode("tokens").alias("token")).join(items, "token")
            .groupBy(*by).agg(F.array_sort(F.collect_set("item")).alias("found")))


def shared_items(known: DataFrame) -> DataFrame:
    """The tokens that enough bad pages share: token, item, n_bad and confidence.

    ``known`` has id, bad and tokens. Tokens on exactly the same pages are one item,
    named after the first of them, so that a long path that a site's pages share counts once.
    """
    return (known.select("id", "bad", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count_if("bad").alias("n_bad"), F.count("*").alias("n"),
                 *[F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"pages{seed}") for seed in (0, 1)])
            .filter(F.col("n_bad") >= MIN_PAGES)
            .withColumn("item", F.min("token").over(Window.partitionBy("n_bad", "n", "pages0", "pages1")))
            .select("token", "item", "n_bad", (F.col("n_bad") / F.col("n")).alias("confidence")))


def mine_rules(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Combinations of URL items that mark bad pages, from (url, bad), and the items' tokens.

    The rules have key, items and confidence, where ``key`` is the combination's
    rarest item and ``confidence`` the share of bad pages among all labelled ones
    that have it. The second table has token and item. An item that is a rule by itself is
    in no other. Rows with a null label are ignored; without enough bad pages both are empty.
    """
    known = labelled.filter("bad is not null").select(
        F.monotonically_increasing_id().alias("id"), "bad",
        tokens_of(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens")).cache()
    shared = shared_items(known).cache()
    items = shared.select("token", "item")
    alone = shared.filter(F.col("confidence") >= MIN_CONFIDENCE).groupBy("item").agg(
        F.first("confidence").alias("confidence")).select(
        F.col("item").alias("key"), F.array("item").alias("items"), "confidence")

    # The other items mark bad pages together with more of their kind, if at all.
    rest = with_items(known, shared.filter(F.col("confidence") < MIN_CONFIDENCE).select("token", "item"), ["id", "bad"]).cache()
    bad = rest.filter("bad").select(F.col("found").alias("items"))
    pages = bad.count()
    if pages < MIN_PAGES:
        return alone, items
    # Half a page less, so that rounding never asks for one more.
    common = FPGrowth(minSupport=(MIN_PAGES - 0.5) / pages).fit(bad).freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("n_bad")).cache()
    good = rest.filter("not bad").groupBy("found").agg(F.count("*").alias("n"))
    uses = good.select(F.explode("found").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    keyed = (common.select("*", F.explode("items").alias("item")).join(uses, "item", "left")
             .groupBy("items", "n_bad").agg(F.min_by("item", F.coalesce("n", F.lit(0))).alias("key")))
    n_good = _matches(good, keyed).groupBy("items").agg(F.sum("n").alias("n_good"))
    confidence = F.col("n_bad") / (F.col("n_bad") + F.coalesce("n_good", F.lit(0)))
    together = (keyed.join(n_good, "items", "left").select("key", "items", confidence.alias("confidence"))
                .filter(F.col("confidence") >= MIN_CONFIDENCE))
    return alone.unionByName(together), items


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and ``confidence``.

    ``rule`` is the longest fixed rule that fits, else null. Without one, the
    page is blocked if a mined rule matches, with its confidence, and allowed
    otherwise. A null URL or one without ``://`` has an empty host and path.
    Repeated pages give repeated rows, other columns are ignored, and an empty table gives an
    empty one. Without labels only the fixed rules block.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # a longer rule overrules
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)

    # Each distinct host and path is looked up once.
    mined, items = mine_rules(labelled)
    places = urls.select("host", "path").distinct().withColumn("tokens", tokens_of(F.col("host"), F.col("path")))
    matches = _matches(with_items(places, items, ["host", "path"]), mined).groupBy("host", "path").agg(F.max("confidence").alias("confidence"))
    judged = urls.withColumns({"rule": rule, "fixed": verdict}).join(matches, ["host", "path"], "left")
    mined_verdict = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("fixed", mined_verdict).alias("verdict"),
                         F.when(F.col("fixed").isNull(), F.col("confidence")).alias("confidence"))
