"""Why the model raised an alert: the share of every feature in the fraud probability.

A feature's contribution is its Shapley value against the usual transaction.  The model
scores every combination of the alert's own and usual values, and the feature gets the
average change that its own value makes.  Combinations differ only in features that are
unusual in the alert, and Spark builds, scores and sums them up where the alert is.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.model import fill_features, score
from fraudlake.schema import FEATURE_COLUMNS
from fraudlake.sources.tables import stored


def lower_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> dict[str, float]:
    """The exact median of each column without nulls, of two middle values the smaller; 0 without rows.

    Approximate quantiles a little below and above the middle enclose it.  Only values
    between them are then counted one by one, a few in ``accuracy`` of the rows.
    """
    near = F.array(F.lit(0.5 - 2 / accuracy), F.lit(0.5 + 2 / accuracy))
    total, *bounds = df.agg(F.count("*"), *[F.percentile_approx(c, near, accuracy) for c in cols]).first()
    if not total:
        return dict.fromkeys(cols, 0.0)
    within = [F.struct(F.lit(c).alias("feature"), F.when(F.col(c) >= low, F.col(c)).alias("value"))
              for c, (low, _) in zip(cols, bounds)]
    kept = [F.when(F.col(c) <= high, pair) for c, pair, (_, high) in zip(cols, within, bounds)]
    counts = df.select(F.inline(F.array_compact(F.array(*kept)))).groupBy("feature", "value").agg(F.count("*").alias("rows"))
    so_far = F.sum("rows").over(Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first()))
    medians = (counts.withColumn("so_far", so_far).filter(F.col("so_far") >= (total + 1) // 2)
               .groupBy("feature").agg(F.min("value")))
    return dict(map(tuple, medians.collect()))


def explain_alerts(model: PipelineModel, features: DataFrame, threshold: float = 0.55,
                   alerts_per_task: int = 1000) -> DataFrame:
    """One row per alert and feature: the alert's value and how far it moved the fraud probability.

    An alert's contributions add up to ``probability - base_probability``, the latter
    being the model's answer for a transaction with the median of every feature.
    """
    rows = stored(score(model, fill_features(features.select("txn_id", *FEATURE_COLUMNS))))
    usual = lower_medians(rows, FEATURE_COLUMNS)
    alerts = rows.filter(F.col("probability") >= threshold).select("txn_id", *FEATURE_COLUMNS)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, alerts.count() // alerts_per_task)

    # bit i of a number stands for the alert's own value of feature i
    bits = {c: 1 << i for i, c in enumerate(FEATURE_COLUMNS)}
    unusual = sum((F.when(F.col(c) != usual[c], bit).otherwise(0) for c, bit in bits.items()), F.lit(0))
    own = F.filter(F.sequence(F.lit(0), F.lit((1 << len(bits)) - 1)), lambda s: s.bitwiseAND(F.col("unusual")) == s)
    combined = (alerts.repartition(tasks, "txn_id").withColumn("unusual", unusual).withColumn("own", F.explode(own))
                .select("txn_id", "unusual", "own", F.struct(*FEATURE_COLUMNS).alias("alert"),
                        *[F.when(F.col("own").bitwiseAND(F.lit(bit)) > 0, F.col(c)).otherwise(usual[c]).alias(c)
                          for c, bit in bits.items()]))
    scored = score(model, combined)

    # with m unusual features, s of the others come before a feature in s! (m - s - 1)! of m! orders
    m, size, p = F.bit_count("unusual"), F.bit_count("own"), F.col("probability")

    def share(bit: int):
        has = F.col("own").bitwiseAND(F.lit(bit)) > 0
        before = F.when(has, size - 1).otherwise(size)
        orders = F.factorial(before) * F.factorial(m - before - 1) / F.factorial(m)
        return F.when(F.col("unusual").bitwiseAND(F.lit(bit)) > 0, F.when(has, p).otherwise(-p) * orders).otherwise(0.0)

    summed = scored.groupBy("txn_id").agg(
        F.first("alert").alias("alert"), *[F.sum(share(bit)).alias(c) for c, bit in bits.items()],
        F.max(F.when(F.col("own") == 0, p)).alias("base_probability"),
        F.max(F.when(F.col("own") == F.col("unusual"), p)).alias("probability"))
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("alert")[c].alias("value"), F.col(c).alias("contribution"))
                     for c in FEATURE_COLUMNS])
    return summed.select("txn_id", F.inline(each), "base_probability", "probability")
