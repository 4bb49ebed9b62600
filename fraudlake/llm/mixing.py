"""Mixing sources of text to target weights.

Sources are weighted by their token shares to the power of an exponent between
0 (all sources equal) and 1 (as they come).  The exponent is searched so that the
mixture meets a target entropy, or is as even as a limit on repetition allows.
The weights are then realised exactly by repeating and cutting sources: a source
is dealt into blocks, every pass over it takes the blocks in another order, and
the last pass ends where the source's token budget does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.llm.tables import row_key, table
from fraudlake.operators.joins import checked_broadcast
from fraudlake.sources.tables import stored

GRID = 32
RESULTS = ["n_tokens", "weight", "epoch", "block", "place"]


def count_tokens(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


@dataclass
class Mixture:
    """A mixing exponent, the corpus size, and what turns shares into repetitions.

    A source with the share p of the tokens is repeated ``scale * p**(exponent - 1)``
    times.
    """

    exponent: float
    scale: float


def fit_exponent(sources: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None,
                 budget_tokens: float | None = None) -> Mixture:
    """Search the exponent for ``sources`` (column ``tokens``, one row per source).

    ``target_entropy`` is the mixture's entropy as a share of that of equal
    weights; otherwise the smallest exponent is taken that repeats no source more
    than ``max_repeats`` times.  Without ``budget_tokens`` the mixture is as large
    as it must be to hold every source at least once.  Both measures fall as the
    exponent grows, so the search halves its range; one aggregate over the sources
    evaluates a whole grid of exponents, which saves rounds.
    """
    sources = sources.where("tokens > 0")
    total, count = sources.agg(F.sum("tokens"), F.count("*")).first()
    if not total:
        return Mixture(1.0, 1.0)
    log_share = F.log(F.col("tokens") / F.lit(float(total)))
    low, high = 0.0, 1.0

    def measures(exponents: list[float]) -> list[tuple[float, float, float]]:
        """Entropy share, most repetitions and scale of each exponent."""
        columns = []
        for i, a in enumerate(exponents):
            power = F.exp(log_share * a)
            columns += [F.sum(power).alias(f"z{i}"), F.sum(power * log_share * a).alias(f"e{i}"),
                        F.max(log_share * (a - 1)).alias(f"most{i}"), F.min(log_share * (a - 1)).alias(f"least{i}")]
        row = sources.agg(*columns).first()
        found = []
        for i in range(len(exponents)):
            z = row[f"z{i}"]
            entropy = (math.log(z) - row[f"e{i}"] / z) / math.log(count) if count > 1 else 1.0
            scale = math.exp(-row[f"least{i}"]) if budget_tokens is None else budget_tokens / total / z
            found.append((entropy, scale * math.exp(row[f"most{i}"]), scale))
        return found

    def too_even(measure: tuple[float, float, float]) -> bool:
        if target_entropy is not None:
            return measure[0] > target_entropy
        return max_repeats is not None and measure[1] > max_repeats * (1 + 1e-9)

    while high - low > 1e-9:
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        fits = [i for i, m in enumerate(measures(grid)) if not too_even(m)]
        best = fits[0] if fits else GRID
        high, low = grid[best], grid[max(0, best - 1)]
        if best == 0:
            break
    return Mixture(high, measures([high])[0][2])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float | None = 2.0, target_entropy: float | None = None,
                budget_tokens: float | None = None, block_tokens: int = 1 << 20, seed: int = 0) -> DataFrame:
    """``docs`` as the sources' mixture: a row for each time that a document is used.

    New columns are ``n_tokens``, the source's ``weight`` in the mixture, and the
    training order: ``epoch`` (the pass over the source, from 0), ``block`` within it
    and ``place`` within the block.  Input columns of these names are replaced.  See
    ``fit_exponent`` for the limits.  By default every document is used at least
    once and at most twice.  Rows without a source form a source of their own; rows
    without an id or a text are mixed like others, with 0 tokens if they have none;
    a source without any token is used once.
    """
    docs = docs.drop(*RESULTS)
    source = row_key(source_col)
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col))
    sizes = stored(docs.select(source.alias("_source"), place.alias("_place"),
                               count_tokens(F.col(text_col)).alias("_tokens")))
    sources = stored(sizes.groupBy("_source").agg(F.sum("_tokens").alias("tokens")))
    mixture = fit_exponent(sources, max_repeats, target_entropy, budget_tokens)
    total = float(sources.agg(F.sum("tokens")).first()[0] or 1)

    share = F.col("tokens") / F.lit(total)
    repeats = F.round(F.when(share > 0, F.lit(mixture.scale) * F.pow(share, F.lit(mixture.exponent - 1)))
                      .otherwise(1.0), 9)
    plan = (sources.withColumn("repeats", repeats)
            .withColumn("passes", F.floor("repeats").cast("int"))
            .withColumn("rest", (F.col("repeats") - F.col("passes")) * F.col("tokens"))
            # a power of two, so that an odd factor permutes the blocks
            .withColumn("mask", F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("tokens") / block_tokens))))
                        .cast("long") - 1))
    mass = plan.agg(F.sum(F.col("repeats") * F.col("tokens"))).first()[0] or 1.0
    plan = plan.withColumn("weight", F.col("repeats") * F.col("tokens") / F.lit(float(mass)))

    def block(epoch: Column) -> Column:
        """The turn of a document's block in a pass."""
        turn = F.xxhash64(F.lit(seed), F.col("_source"), epoch)
        mixed = F.col("_place").bitwiseXOR(turn).bitwiseAND(F.col("mask"))
        return (mixed * (turn.bitwiseAND(F.lit(0xFFFF)) * 2 + 1)).bitwiseAND(F.col("mask"))

    # the last, partial pass ends inside one block, with the last document that at least half fits
    partial = (sizes.join(checked_broadcast(plan.where("rest >= 0.5")), "_source")
               .withColumn("block", block(F.col("passes"))))
    blocks = partial.groupBy("_source", "block", "rest").agg(F.sum("_tokens").alias("size"))
    up_to = F.sum("size").over(Window.partitionBy("_source").orderBy("block"))
    last = (blocks.withColumn("before", up_to - F.col("size"))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
            .select("_source", F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("open")))
    inside = partial.join(checked_broadcast(last), "_source").where("block = last_block")
    up_to = F.sum("_tokens").over(Window.partitionBy("_source").orderBy("_place", "_tokens"))
    half_in = up_to - F.col("_tokens") / 2 <= F.col("open")
    ends = (inside.withColumn("taken", half_in).groupBy("_source")
            .agg(F.max("last_block").alias("last_block"), F.max(F.when(F.col("taken"), F.col("_place"))).alias("last_place")))
    plan = stored(plan.join(ends, "_source", "left")
                  .select("_source", "passes", "mask", "weight", "last_block", "last_place"))

    rows = docs.select(F.struct("*").alias("row"), source.alias("_source"), place.alias("_place"))
    rows = rows.join(checked_broadcast(plan), "_source")
    turn = block(F.col("passes"))
    again = (turn < F.col("last_block")) | ((turn == F.col("last_block")) & (F.col("_place") <= F.col("last_place")))
    uses = F.col("passes") + F.when(again, 1).otherwise(0)
    epochs = F.when(uses > 0, F.sequence(F.lit(0), uses - 1)).otherwise(F.array().cast("array<int>"))
    return (rows.withColumn("epoch", F.explode(epochs))
            .select("row.*", count_tokens(F.col("row")[text_col]).alias("n_tokens"), "weight", "epoch",
                    block(F.col("epoch")).alias("block"),
                    F.xxhash64("_place", "epoch").alias("place")))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' sources mixed as evenly as using every document once or twice allows."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
