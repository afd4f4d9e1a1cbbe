"""URL filtering against dated domain lists.

A blocklist changes over time.  Its dated entries (a domain is listed or
delisted on a day) become validity intervals, and each capture is judged by
the entries that were active on the day it was fetched, not by today's list.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; NULL if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    host = F.lower(F.regexp_replace(host, r"\.+$", ""))
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn ``(category, domain, day, listed)`` into ``(category, domain, valid_from, valid_to)``.

    An entry holds until the next one for the same category and domain;
    ``valid_to`` is exclusive and NULL while the listing lasts.  If a day both
    lists and delists a domain, it is listed.  Entries with a NULL in any of
    the four columns are ignored, repeated ones count once.
    """
    daily = (
        entries.select("category", F.lower("domain").alias("domain"), "day", "listed")
        .dropna()
        .groupBy("category", "domain", "day")
        .agg(F.max("listed").alias("listed"))
    )
    # At most one row per day and domain, so a window stays small however often a domain occurs.
    next_day = F.lead("day").over(Window.partitionBy("category", "domain").orderBy("day"))
    return (
        daily.withColumn("valid_to", next_day)
        .where("listed")
        .select("category", "domain", F.col("day").alias("valid_from"), "valid_to")
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url", day_col: str = "fetched_on") -> DataFrame:
    """Add ``blocked``, ``categories`` and ``matched_domain`` to every capture.

    A listed domain covers its subdomains; ``matched_domain`` is the longest one
    that applies.  Captures without a host or a day are not blocked.  Repeated
    captures stay; input columns with the names of the three results are
    replaced.  Hosts are looked up once per day, so a host with a large share of
    all captures costs no more than any other.
    """
    results = ["blocked", "categories", "matched_domain"]
    rows = captures.drop(*results).withColumns({"_host": host_of(F.col(url_col)), "_day": F.col(day_col)})
    labels = F.split("_host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    visits = rows.select("_host", "_day").dropna().distinct().withColumn("domain", F.explode(suffixes))
    active = (
        visits.join(validity_intervals(entries), "domain")
        .where("_day >= valid_from and (valid_to is null or _day < valid_to)")
        .groupBy("_host", "_day")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.max_by("domain", F.length("domain")).alias("matched_domain"),
        )
    )
    return (
        rows.join(active, ["_host", "_day"], "left")
        .withColumn("blocked", F.col("categories").isNotNull())
        .select(*[F.col(f"`{c}`") for c in rows.columns if c not in ("_host", "_day")], *results)
    )
