"""URL block lists as they stood when a page was fetched.

List entries are dated: a host or URL prefix is added on one day and may be taken off
on another.  The dated entries of one rule become intervals in which it is active,
and each capture is judged by the rules active at its fetch time.  A capture looks up
its host, the domains above it and the prefixes of its path, so the join is on equal
keys and the time only picks the interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def active_intervals(entries: DataFrame) -> DataFrame:
    """From dated entries (rule, action, at) the times from which and until which a rule is active.

    ``action`` is ``add`` or ``remove``; ``active_until`` is null while a rule is still on
    the list, and excluded otherwise.  Repeated adds extend nothing, removals of absent
    rules do nothing, and of entries of the same instant ``remove`` comes last.  Entries
    with a null field are left out.  Rules are compared in lower case.
    """
    history = Window.partitionBy("rule").orderBy("at", "action")
    changes = (
        entries.select(F.lower(F.trim("rule")).alias("rule"), F.lower("action").alias("action"), "at")
        .dropna()
        .where(F.col("action").isin("add", "remove"))
        .distinct()
        .withColumn("before", F.lag("action", 1, "remove").over(history))
        .where("action <> before")
    )
    return (
        changes.withColumn("active_until", F.lead("at").over(history))
        .where("action = 'add' AND (active_until IS NULL OR active_until > at)")
        .select("rule", F.col("at").alias("active_from"), "active_until")
    )


def rule_keys(url: Column) -> Column:
    """All rules that would match a URL: its host, the domains above it, and host with path prefixes."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:]*)", 1), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    steps = F.filter(F.split(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "/"), lambda step: step != "")
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")),
    )
    return F.array_distinct(F.concat(domains, prefixes))


def filter_captures(captures: DataFrame, entries: DataFrame, keep: list[str]) -> DataFrame:
    """Each capture with the rules that block it at its fetch time, and whether there are none.

    ``captures`` has ``url``, ``fetched_at`` and the columns named in ``keep``, which
    identify a capture.  Rows are first reduced to distinct hosts, paths and times, so a
    busy site costs no more than its distinct captures.  A null URL or time matches no rule.
    Captures equal in all these columns become one row.
    """
    captures = captures.select(*keep, "url", "fetched_at").distinct()
    intervals = active_intervals(entries)
    keys = captures.select(*keep, "url", "fetched_at", F.explode(rule_keys(F.col("url"))).alias("rule"))
    blocked = (
        keys.join(intervals, "rule")
        .where("fetched_at >= active_from AND (active_until IS NULL OR fetched_at < active_until)")
        .groupBy(*keep, "url", "fetched_at")
        .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    )
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"b.{name}")) for name in (*keep, "url", "fetched_at")]
    joined = captures.alias("c").join(blocked.alias("b"), same, "left")
    return joined.select("c.*", F.coalesce("b.rules", F.array().cast("array<string>")).alias("rules")).withColumn(
        "kept", F.size("rules") == 0
    )
