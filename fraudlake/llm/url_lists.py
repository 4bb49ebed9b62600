"""Filtering captures of web pages by lists that change over time.

A capture is judged by the lists as they stood when it was fetched.  The dated
changes of a list become intervals in which a domain was listed, and each capture
meets the interval of its host, or of a domain above it, that holds at its fetch
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.joins import checked_broadcast

RESULTS = ["lists", "blocked"]
# Scheme, user, and the host up to a port or path.  The rest of the URL may be invalid,
# as crawled ones often are.
HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^/?#\\:\s]*)"


def host(url: Column) -> Column:
    """The URL's host in lower case without a final dot; null if it has none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all domains above it: a.b.c, b.c, c."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_to) from (list, domain, changed_at, listed).

    A change holds until the next one of the same list and domain; the last one
    has no end.  Of several changes at one time a listing wins.  Changes with a
    null are ignored.
    """
    changes = (changes.select("list", F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "changed_at", "listed")
               .dropna().groupBy("list", "domain", "changed_at").agg(F.max("listed").alias("listed")))
    entry = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(entry)).where("listed")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with the ``lists`` that held its host when it was fetched, and ``blocked``.

    ``lists`` is sorted and empty where none did; ``blocked`` says whether there is
    any.  A capture without a time or a readable host is not blocked.  Input columns
    that have the name of a result are replaced.  An interval includes its first
    moment and excludes its last.
    """
    captures = captures.drop(*RESULTS)
    found = host(F.col(url_col))
    visits = (captures.select(found.alias("host"), F.col(time_col).alias("at")).dropna().distinct()
              .withColumn("domain", F.explode(domains(F.col("host")))))
    intervals = checked_broadcast(validity_intervals(changes), materialize=True)
    listed = (visits.join(intervals, "domain")
              .where((F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
              .groupBy(F.col("host").alias("_host"), F.col("at").alias("_at"))
              .agg(F.array_sort(F.collect_set("list")).alias("lists")))
    rows = captures.select(F.struct("*").alias("row"), found.alias("_host"), F.col(time_col).alias("_at"))
    return (rows.join(listed, ["_host", "_at"], "left")
            .select("row.*", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("lists").isNotNull().alias("blocked")))
