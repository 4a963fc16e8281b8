"""Judge web captures by the block list as it stood when each page was fetched.

A list changes: domains are added, taken off again and added under other reasons. Each
dated entry becomes an interval in which it holds, and an as-of join finds the entries
that were active at a capture's fetch time. No Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a web address without user, port, closing dot and the brackets of IPv6; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#@\s]+\]|[^/?#:@\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"^\[|\]$|\.+$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """The times at which each domain was listed.

    ``entries`` has ``domain``, ``listed`` (true: put on the list, false: taken off),
    ``category`` and ``since``. An entry holds from ``since`` until the domain's next one.
    Of several entries for one domain at one time, listing wins over removal, then the
    category first by name. Entries without domain, time or ``listed`` say nothing.
    """
    clean = entries.select(F.lower(F.btrim("domain", F.lit(" .[]"))).alias("domain"), "since", "listed", "category") \
        .where("domain != '' and since is not null and listed is not null")
    one = clean.groupBy("domain", "since").agg(
        F.max("listed").alias("listed"), F.min(F.when(F.col("listed"), F.col("category"))).alias("category"))
    until = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return one.withColumn("until", until).where("listed").drop("listed")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``blocked``, ``domain``, ``category`` and ``listed_since`` to every capture.

    ``captures`` needs ``url`` and ``fetched_at``. A capture is blocked when its host or any
    domain above it was listed at its fetch time, the start of an interval included and its
    end not; the most specific such domain is named. Captures without a host or fetch time
    are not blocked. Every capture comes back once, repeated rows as often as they are there;
    columns of the added names are replaced.

    List entries are matched to distinct hosts, so a host with a third of all pages or a
    top-level domain above most of them adds one row there. Each host then carries its few
    intervals to its captures, in one join that Spark may split wherever a host is frequent.
    """
    added = ("host", "blocked", "domain", "category", "listed_since")
    pages = captures.drop(*added).withColumn("host", host_of(F.col("url")))
    listed_hosts = pages.select("host").where("host is not null").distinct() \
        .withColumn("domain", F.explode(domains_of(F.col("host")))) \
        .join(entry_intervals(entries), "domain") \
        .groupBy("host").agg(F.collect_list(
            F.struct(F.length("domain").alias("n"), "domain", "category", "since", "until")).alias("intervals"))
    at = F.col("fetched_at")
    active = F.filter("intervals", lambda i: (i["since"] <= at) & (i["until"].isNull() | (at < i["until"])))
    return pages.join(listed_hosts, "host", "left") \
        .withColumn("hit", F.array_max(active)) \
        .select(*pages.columns, F.col("hit").isNotNull().alias("blocked"), "hit.domain", "hit.category",
                F.col("hit.since").alias("listed_since"))
