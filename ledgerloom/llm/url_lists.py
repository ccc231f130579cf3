"""URL filtering with lists that change over time.

List entries are dated: a pattern is added on one day and may be removed on a
later one. They become validity intervals, and each capture is judged by the
entries that were active on the day it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pattern_of(url: Column) -> Column:
    """Host and path of a URL or list entry: without scheme, user, port, query
    and closing slashes, the host in lower case."""
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.+$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(url, parts, 2), r"[/\s]+$", ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals, one row for each pattern.

    ``entries`` has ``pattern`` (a domain, or a host with a path), ``category``,
    ``day`` and ``added`` (false: removed). An entry holds from its day until
    the day of the next one for the same pattern and category. If both an
    addition and a removal fall on one day, the addition counts. Entries
    without a pattern or day are left out. ``active`` lists the intervals,
    with the first day outside as ``until``.
    """
    daily = (entries.select(pattern_of(F.col("pattern")).alias("pattern"), "category", "day", "added")
             .filter("pattern <> '' and day is not null")
             .groupBy("pattern", "category", "day").agg(F.max("added").alias("added")))
    following = Window.partitionBy("pattern", "category").orderBy("day")
    return (daily.withColumn("until", F.lead("day").over(following)).filter("added")
            .groupBy("pattern").agg(F.collect_list(F.struct("day", "until", "category")).alias("active")))


def _candidates(pattern: Column, depth: int) -> Column:
    """Every pattern that covers a page: its host and parent domains, and its
    host with the first parts of the path, as deep as any entry goes."""
    parts = F.split(pattern, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(depth))),
                        lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the entries active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched`` (a date). Returns
    these with ``blocked`` and the ``categories`` and ``patterns`` that apply,
    sorted. Equal captures give one row. A null URL or date is never blocked.
    """
    lists = validity_intervals(entries)
    depth = lists.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    keys = captures.select("page_id", "url", "fetched",
                           F.explode_outer(_candidates(pattern_of(F.col("url")), depth)).alias("pattern"))
    active = F.filter("active", lambda x: (x["day"] <= F.col("fetched"))
                      & (x["until"].isNull() | (F.col("fetched") < x["until"])))
    found = keys.join(lists, "pattern", "left").withColumn("active", active)
    hit = F.size(F.coalesce("active", F.array())) > 0
    return (found.groupBy("page_id", "url", "fetched")
            .agg(F.coalesce(F.max(hit), F.lit(False)).alias("blocked"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("active.category")))).alias("categories"),
                 F.array_sort(F.collect_set(F.when(hit, F.col("pattern")))).alias("patterns")))
