"""Filtering page addresses by rules and by a character language-model ratio.

Rules judge the addresses they fit. Those addresses also train two smoothed
variable-order Markov models, one on accepted and one on rejected addresses,
and the difference of the two log-likelihoods per character judges the rest.
The cut between accept and reject is calibrated on the addresses that rules judge.

Characters count as they are and contexts are up to six characters long. The models
are a DataFrame with one row per stretch of seven characters, which grows with the
addresses and is joined to them. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import UPPER, stored

#: Stands for the edge of the text.
EDGE = "\0"
ORDER = 6

#: The part between the first :// and the path, and the path up to a query or fragment.
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"

DEFAULT_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for NULL or without ``://``."""
    part = [F.coalesce(F.regexp_extract(url, HOST_AND_PATH, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], UPPER, UPPER.lower()), part[1]


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, else NULL. A rule fits its host and all subdomains if the path starts with its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one tested first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Each character and the closing edge, with the ``ORDER`` characters before it."""
    padded = F.split(F.concat(F.lit(EDGE * ORDER), text, F.lit(EDGE)), "")
    # The outer transform binds the characters once, so that the text isn't split again for every gram.
    return F.transform(F.array(padded), lambda row: F.transform(F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: F.array_join(
        F.slice(row, i, ORDER + 1), "")))[0]


def _ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log(P accepted / P rejected) in billionths for every gram of ``counts`` (gram, a, r).

    Each order is smoothed towards the one below it by the number of distinct
    successors of the context (Witten and Bell).
    """
    below = None
    for order in range(ORDER + 1):
        cells = counts.groupBy(F.substring("gram", ORDER - order + 1, order + 1).alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = Window.partitionBy(F.substring("gram", 1, order))
        if below is None:
            cells = cells.withColumn("low_a", 1 / F.count("*").over(context)).withColumn("low_r", F.col("low_a"))
        else:
            cells = cells.withColumn("low", F.substring("gram", 2, order)).join(below, "low")
        for x in ("a", "r"):
            total, kinds = F.sum(x).over(context), F.sum((F.col(x) > 0).cast("int")).over(context)
            smoothed = (F.col(x) + kinds * F.col(f"low_{x}")) / (total + kinds)
            cells = cells.withColumn(f"p_{x}", F.when(total > 0, smoothed).otherwise(F.col(f"low_{x}")))
        below = cells.select(F.col("gram").alias("low"), F.col("p_a").alias("low_a"), F.col("p_r").alias("low_r"))
    # Whole numbers have the same sum in any order.
    return below.select(F.col("low").alias("gram"), F.round(F.log(F.col("low_a") / F.col("low_r")) * 1e9).cast("long").alias("ratio"))


def _address_scores(addresses: DataFrame) -> DataFrame:
    """``addresses`` (address, accepted, rows) with the ``score`` of each; ``accepted`` is NULL where no rule fits."""
    addresses = stored(addresses.withColumn("id", F.monotonically_increasing_id()), "url-addresses")
    grams = addresses.select("id", "accepted", "rows", F.explode(_grams(F.col("address"))).alias("gram"))
    count = lambda which: F.sum(F.when(which, F.col("rows")).otherwise(0))
    counts = stored(grams.groupBy("gram").agg(count(F.col("accepted")).alias("a"), count(~F.col("accepted")).alias("r")), "url-grams")
    scores = (grams.select("id", "gram").join(stored(_ratios(counts), "url-model"), "gram")
              .groupBy("id").agg((F.sum("ratio") / F.count("*") / 1e9).alias("score")))
    return stored(addresses.join(scores, "id").drop("id"), "url-scores")


def _calibrated_cut(scores: DataFrame) -> DataFrame:
    """One row: the score at which the shares of misjudged accepted and rejected addresses have the least sum.

    Scores are counted in steps of 0.01, so there are a few thousand rows at
    most. The cut lies halfway to the next lower score found. It is NULL
    unless both kinds of address exist.
    """
    steps = scores.groupBy(F.floor(F.col("score") * 100).alias("step")).agg(
        F.sum(F.col("accepted").cast("long") * F.col("rows")).alias("a"), F.sum((~F.col("accepted")).cast("long") * F.col("rows")).alias("r"))
    below, every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    lost = F.coalesce(F.sum("a").over(below), F.lit(0)) / F.nullif(F.sum("a").over(every), F.lit(0))
    passed = 1 - F.coalesce(F.sum("r").over(below), F.lit(0)) / F.nullif(F.sum("r").over(every), F.lit(0))
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step"))) / 200
    return (steps.select(middle.alias("cut"), (lost + passed).alias("error")).where("error is not null")
            .agg(F.min(F.struct("error", "cut"))["cut"].alias("cut")))


def judge_urls(pages: DataFrame, rules: Mapping[str, str] | None = None, url_col: str = "url") -> DataFrame:
    """Every input row with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    A fitting rule decides. Without one, an address passes if its score
    (accepted against rejected, per character) is at least the calibrated cut.
    If the rules accept or reject nothing, there is no cut and all others pass.
    NULL and malformed addresses have an empty host and path and are scored as
    empty text. Repeated rows count each time. Input columns named like a
    result column are replaced.
    """
    rules = DEFAULT_RULES if rules is None else rules
    host, path = host_and_path(F.col(f"`{url_col}`"))
    rows = pages.withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    rows = rows.withColumn("verdict", verdicts)
    rows = rows.drop("score").withColumn("_address", F.concat("host", "path"))
    scores = _address_scores(rows.groupBy(F.col("_address").alias("address"), (F.col("verdict") == "allow").alias("accepted"))
                             .agg(F.count("*").alias("rows")))
    cut = stored(_calibrated_cut(scores.where("accepted is not null")), "url-cut")
    scored = rows.join(scores.select(F.col("address").alias("_address"), "score"), "_address").drop("_address")
    passes = F.coalesce(F.col("score") >= cut.scalar(), F.lit(True))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(passes, "allow").otherwise("block")))
