"""The deployed model's score log and the one current score per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_scores(scores: DataFrame) -> DataFrame:
    """One current score per txn_id: latest ``scored_at``, then larger ``score_id``.

    Rows with a null probability are ignored.  The version is trimmed and
    lower-cased and does not affect the choice.  The output is hash-partitioned
    by txn_id, so joining it to Silver (also deduplicated by txn_id) needs no
    further exchange.
    """
    w = Window.partitionBy("txn_id").orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    return (scores.filter(F.col("probability").isNotNull())
                  .withColumn("_rank", F.row_number().over(w))
                  .filter(F.col("_rank") == 1)
                  .select("txn_id", "score_id",
                          F.lower(F.trim("model_version")).alias("model_version"),
                          "scored_at", "probability"))


def with_chosen_score(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Silver rows with the chosen ``probability`` (null when unscored)."""
    chosen = latest_scores(scores).select("txn_id", "probability")
    return silver.join(chosen, "txn_id", "left")


LATEST_SCORES_SQL = """
SELECT txn_id, score_id, lower(trim(model_version)) AS model_version, scored_at, probability
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores WHERE probability IS NOT NULL)
WHERE rn = 1
"""

# Silver rows joined to their chosen score, as a DuckDB CTE to append to the
# Silver statement.
SCORED_CTE = """,
chosen AS (
  SELECT txn_id, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE probability IS NOT NULL) WHERE rn = 1),
scored AS (SELECT s.*, c.probability FROM silver s LEFT JOIN chosen c USING (txn_id))
"""
