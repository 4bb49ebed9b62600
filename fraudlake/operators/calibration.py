"""Turning model scores into probabilities that can be multiplied with money.

The classifier is trained on a rebalanced sample, so its scores rank transactions but
are far above real fraud probabilities.  Isotonic regression on past labels maps them to
observed fraud rates without changing their order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.operators.quality import SILVER_CTE
from fraudlake.sources.scores import SCORED_CTE
from fraudlake.sources.tables import stored


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The best non-decreasing function from score to fraud rate; ``None`` without labelled rows.

    Rows are summed up per distinct score first.  Spark then merges neighbouring scores
    within partitions, and only the steps that remain reach the driver.
    """
    rates = stored(scored.filter(F.col("is_fraud").isNotNull() & F.col("probability").isNotNull())
                   .groupBy("probability")
                   .agg(F.avg(F.col("is_fraud").cast("int")).alias("rate"), F.count("*").cast("double").alias("rows")))
    if rates.isEmpty():
        return None
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="rows",
                              predictionCol="calibrated").fit(rates)


def calibrate(scored: DataFrame, first_day: str) -> DataFrame:
    """Scored rows from ``first_day`` on with the fraud rate that their score had before that day.

    ``expected_loss`` is that rate times the amount.  Between the scores seen before, rates
    are interpolated; outside of them they stay at the nearest one's.  Without any
    labelled row before ``first_day`` both columns are null.
    """
    scored = scored.filter(F.col("probability").isNotNull())
    model = fit_calibration(scored.filter(F.col("event_date") < first_day))
    rows = scored.filter(F.col("event_date") >= first_day).select("txn_id", "probability", "amount")
    rated = model.transform(rows) if model else rows.withColumn("calibrated", F.lit(None).cast("double"))
    return rated.select("txn_id", "probability", "calibrated",
                        (F.col("calibrated") * F.col("amount").cast("double")).alias("expected_loss"))


# The same function as the largest, over all starts up to a score, of the smallest mean
# label from there to an end at or after the score.
CALIBRATED_SCORES_SQL = SILVER_CTE + SCORED_CTE + """,
rates AS (
  SELECT probability AS s, row_number() OVER (ORDER BY probability) AS i,
    sum(sum(CAST(is_fraud AS INT))) OVER (ORDER BY probability) AS frauds, sum(count(*)) OVER (ORDER BY probability) AS n
  FROM scored WHERE event_ts < TIMESTAMP '2026-03-01' AND is_fraud IS NOT NULL AND probability IS NOT NULL
  GROUP BY probability),
means AS (
  SELECT a.i AS first, b.i AS last,
    CAST(b.frauds - coalesce(z.frauds, 0) AS DOUBLE) / (b.n - coalesce(z.n, 0)) AS mean
  FROM rates a JOIN rates b ON b.i >= a.i LEFT JOIN rates z ON z.i = a.i - 1),
lowest AS (
  SELECT first, last AS i, min(mean) OVER (PARTITION BY first ORDER BY last DESC) AS mean FROM means),
steps AS (SELECT s, max(mean) AS f FROM lowest JOIN rates USING (i) GROUP BY s),
placed AS (
  SELECT t.txn_id, t.probability, CAST(t.amount AS DOUBLE) AS amount, lo.s AS s0, lo.f AS f0, hi.s AS s1, hi.f AS f1
  FROM (SELECT * FROM scored WHERE event_ts >= TIMESTAMP '2026-03-01' AND probability IS NOT NULL) t
  ASOF LEFT JOIN steps lo ON t.probability >= lo.s ASOF LEFT JOIN steps hi ON t.probability <= hi.s),
rated AS (
  SELECT txn_id, probability, amount, CASE WHEN s0 IS NULL THEN f1 WHEN s1 IS NULL OR s0 = s1 THEN f0
    ELSE f0 + (f1 - f0) * (probability - s0) / (s1 - s0) END AS calibrated FROM placed)
SELECT txn_id, probability, calibrated, calibrated * amount AS expected_loss FROM rated
"""
