"""URL rules: allow or block pages by host and path, the longest rule deciding.

A rule covers a host with all its subdomains, and the paths that start with
its own. Hosts are turned round (``com.example.www.``), so a rule covers
exactly the keys that start with its key: an interval in their sorted order.
Rules and URLs are merged in that order and swept once. Where a rule starts,
the sweep takes up the stack of the rules that are active there, each nested
in the one before; a URL looks down the stack it meets for those that still
cover it. The first sweep goes over the hosts and finds the hosts with rules
that a URL lies under; the second goes over the paths below each of these.

Everything is a DataFrame operation. Each distinct host and path is judged
once. Top-level domains are swept side by side, as are the hosts with rules.
One with many URLs is dealt into slices that each get a copy of its rules, so
one popular domain never waits for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# URLs of one zone that are swept together.
SLICE = 100_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _turned(host: Column) -> Column:
    """The labels of the host from the last to the first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _top(host: Column) -> Column:
    """The top-level domain of the host, with a dot behind it."""
    return F.concat(F.substring_index(host, ".", -1), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """``(zone, key, stack)``: with each rule, the rules of its zone that are active where it starts, outermost first."""
    prefixes = rules.select("zone", "key", F.explode(F.transform(F.sequence(F.lit(0), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("outer"))
    outer = rules.select("zone", F.col("key").alias("outer"), "rule")
    entry = F.struct(F.length("outer").alias("size"), F.col("outer").alias("key"), "rule")
    return prefixes.join(outer, ["zone", "outer"]).groupBy("zone", "key").agg(F.array_sort(F.collect_list(entry)).alias("stack"))


def _sweep(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, active)``: for each URL under a rule, the rules whose key its own starts with, outermost first.

    ``urls`` has the columns ``zone``, ``key``, ``host`` and ``path``;
    ``rules`` has one row per ``zone`` and ``key``, and what to return as ``rule``.
    """
    stacks = _stacks(rules)
    crowds = urls.groupBy("zone").count().join(stacks.select("zone").distinct(), "zone")
    slices = crowds.select("zone", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    met = urls.join(slices, "zone").select(
        "zone", F.pmod(F.xxhash64("host", "path"), "slices").cast("int").alias("slice"), "key", F.lit(1).alias("kind"), "host", "path", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack")
    )
    none = F.lit(None).cast("string")
    starts = stacks.join(slices, "zone").select(
        "zone", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "key", F.lit(0).alias("kind"), none.alias("host"), none.alias("path"), "stack"
    )
    order = Window.partitionBy("zone", "slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = met.unionByName(starts).withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("kind = 1 AND stack IS NOT NULL")
    active = F.transform(F.filter("stack", lambda r: F.col("key").startswith(r["key"])), lambda r: r["rule"])
    return swept.select("host", "path", active.alias("active")).where(F.size("active") > 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. ``rule`` is
    the host and path of the longest rule that fits, or null; the verdict is
    then ``default``. Of equal rules with different verdicts, the first in
    alphabetical order counts. A null URL, or one without ``://``, has an
    empty host and path. Columns of ``pages`` with the name of a result are
    replaced; repeated rows are all returned.
    """
    results = ("host", "path", "rule", "verdict")
    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in results], url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    places = kept.select("host", "path").distinct()

    named = rules.select(_turned(F.col("host")).alias("zone"), F.col("path").alias("key"), F.struct("verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("depth")).alias("rule"))
    ruled = rules.select(_top(F.col("host")).alias("zone"), _turned(F.col("host")).alias("key")).distinct().withColumn("rule", F.col("key"))
    under = _sweep(places.select(_top(F.col("host")).alias("zone"), _turned(F.col("host")).alias("key"), "host", "path"), ruled)
    below = under.select(F.explode("active").alias("zone"), F.col("path").alias("key"), "host", "path")
    fits = _sweep(below, named.groupBy("zone", "key").agg(F.min("rule").alias("rule"))).select("host", "path", F.element_at("active", -1).alias("r"))
    # Of two rules of one length, the one of the longer host counts.
    size = F.struct(F.length("r.rule"), "r.depth")
    best = fits.groupBy("host", "path").agg(F.max_by("r", size).alias("r")).select("host", "path", "r.rule", "r.verdict")
    return kept.join(best, ["host", "path"], "left").select(*kept.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
