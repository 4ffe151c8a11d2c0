"""URL block lists as of the time of each capture.

List providers publish dated changes: a domain is added to or removed from a list on a day. Judging
an old capture by today's list drops pages that were fine when fetched and keeps pages that were not,
so the changes become validity intervals and every capture meets the entries active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listing_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, domain, listed_from, listed_to) from changes (list_name, domain, changed_at, listed).

    An interval holds ``listed_from`` and not ``listed_to``; an entry never removed has a null
    ``listed_to``. Domains compare in lower case without outer dots. Repeated changes change nothing;
    of an addition and a removal at the same time, the addition counts. Changes with a null field are left out.
    """
    domain = F.lower(F.regexp_replace("domain", r"^\.+|\.+$", ""))
    steps = (changes.select("list_name", domain.alias("domain"), F.col("changed_at").cast("timestamp").alias("changed_at"), "listed")
             .dropna().where("domain != ''").groupBy("list_name", "domain", "changed_at").agg(F.max("listed").alias("listed")))
    by_time = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    turns = steps.withColumn("was", F.lag("listed", 1, False).over(by_time)).where("listed != was")
    return (turns.withColumn("listed_to", F.lead("changed_at").over(by_time)).where("listed")
            .select("list_name", "domain", F.col("changed_at").alias("listed_from"), "listed_to"))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without a final dot; null when the URL has none."""
    return F.nullif(F.lower(F.regexp_replace(F.try_parse_url(url, F.lit("HOST")), r"\.+$", "")), F.lit(""))


def active_listings(captures: DataFrame, intervals: DataFrame, keys: list[str], url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """One row for each distinct (keys, url, fetch time) of ``captures``: host, blocked, and the sorted names of the lists that block it.

    An entry covers its domain and all subdomains. A capture without a host or time is on no list.
    A popular host meets only its own few intervals, and the join's large partitions can be split at run time.
    """
    named = [F.col(f"`{k}`").alias(f"key{i}") for i, k in enumerate(keys)]
    host = host_of(F.col(f"`{url}`"))
    base = captures.select(*named, F.col(f"`{url}`").alias("capture_url"), F.col(f"`{fetched_at}`").cast("timestamp").alias("at"), host.alias("host"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    covered = base.select("*", F.explode_outer(F.when(F.col("host").isNotNull(), parents)).alias("covering"))
    active = (F.col("covering") == F.col("domain")) & (F.col("at") >= F.col("listed_from")) & (F.col("listed_to").isNull() | (F.col("at") < F.col("listed_to")))
    matched = covered.join(intervals.select("list_name", "domain", "listed_from", "listed_to"), active, "left")
    rows = matched.groupBy(*[f"key{i}" for i in range(len(keys))], "capture_url", "at", "host").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    return rows.select(*[F.col(f"key{i}").alias(k) for i, k in enumerate(keys)], F.col("capture_url").alias(url), F.col("at").alias(fetched_at),
                       "host", (F.size("lists") > 0).alias("blocked"), "lists")
