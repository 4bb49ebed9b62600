"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns ``a`` and ``b``).

    The component is named by its smallest node.  Links are rewired in two
    alternating steps until nothing changes: first every node hands its larger
    neighbours to its smallest one, then it joins its smaller neighbours to the
    smallest of them.  Both keep components intact and turn each into a star in
    about as many rounds as the logarithm of its diameter; no step gathers the
    neighbours of a node, so large components are no hot groups.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        wide = (both.join(smallest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        smallest = wide.groupBy("a").agg(F.min("b").alias("root"))
        narrow = (wide.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .unionAll(smallest.select("a", F.col("root").alias("b"))))
        links = stored(narrow.distinct())
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
