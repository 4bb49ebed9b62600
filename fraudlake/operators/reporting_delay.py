"""How many frauds of recent weeks have yet to be reported.

Cardholders notice a fraud days or weeks later, so fresh weeks always look safer than
they are.  Older weeks show how reports come in: from the frauds known after j weeks to
those known after j + 1 they grow by a factor, which is applied to the weeks that are
still that young (the chain-ladder method of insurers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.columns import utc_date
from fraudlake.operators.known_labels import first_confirmations
from fraudlake.operators.quality import SILVER_CTE


def week_number(day: Column) -> Column:
    """Weeks since the one that begins on Monday, 5 January 1970."""
    return F.floor(F.date_diff(day, F.lit(dt.date(1970, 1, 5))) / 7).cast("int")


def expected_frauds(silver: DataFrame, confirmations: DataFrame, last_week: str) -> DataFrame:
    """Per week up to ``last_week``: transactions, frauds reported by then, and those to be expected.

    ``last_week`` is the Monday of the last complete week; reports after it change
    nothing.  Transactions and reports are counted per week and delay first, so all
    further steps work on a table that grows with the number of weeks alone.
    """
    last = dt.date.fromisoformat(last_week)
    last_number = (last - dt.date(1970, 1, 5)).days // 7
    own = week_number(utc_date("event_ts"))
    delay = F.when(F.col("known_at").isNotNull(), F.greatest(week_number(utc_date("known_at")) - own, F.lit(0)))
    counted = (silver.filter(F.col("event_date") < last + dt.timedelta(days=7))
               .select("txn_id", "event_ts").join(first_confirmations(confirmations), "txn_id", "left")
               .groupBy((F.lit(last_number) - own).alias("age"), delay.alias("delay")).agg(F.count("*").alias("rows")))
    weeks = counted.groupBy("age").agg(F.sum("rows").alias("transactions"))

    by_delay = Window.partitionBy("age").orderBy("delay")
    known = (weeks.select("age", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
             .join(counted, ["age", "delay"], "left")
             .withColumn("known", F.sum(F.coalesce("rows", F.lit(0))).over(by_delay))
             .withColumn("known_later", F.lead("known").over(by_delay)))
    younger = known.filter(F.col("known_later").isNotNull())
    growth = younger.groupBy("delay").agg(
        F.coalesce(F.try_divide(F.sum("known_later"), F.sum("known")), F.lit(1.0)).alias("factor"))
    factors = growth.agg(F.sort_array(F.collect_list(F.struct("delay", "factor"))).alias("factors"))

    reports = known.filter(F.col("delay") == F.col("age")).select("age", F.col("known").alias("reported_frauds"))
    ahead = F.filter("factors", lambda f: f["delay"] >= F.col("age"))
    expected = F.aggregate(ahead, F.col("reported_frauds").cast("double"), lambda frauds, f: frauds * f["factor"])
    return (weeks.join(reports, "age").join(F.broadcast(factors))  # one row, a factor for every week of age
            .withColumn("expected_frauds", expected)
            .select(F.date_sub(F.lit(last), F.col("age") * 7).alias("week"), "transactions", "reported_frauds",
                    "expected_frauds", (F.col("expected_frauds") / F.col("transactions")).alias("expected_rate")))


EXPECTED_FRAUDS_SQL = SILVER_CTE + """,
reports AS (SELECT txn_id, min(confirmed_at) AS known_at FROM fraud_confirmations GROUP BY 1),
delays AS (
  SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week,
    greatest(0, date_diff('day', date_trunc('week', event_ts), date_trunc('week', CAST(known_at AS TIMESTAMP))) // 7)
      AS delay, known_at IS NOT NULL AS reported
  FROM silver LEFT JOIN reports USING (txn_id) WHERE event_ts < TIMESTAMP '2026-03-30'),
weeks AS (SELECT week, date_diff('day', week, DATE '2026-03-23') // 7 AS age, count(*) AS transactions
          FROM delays GROUP BY 1),
known AS (
  SELECT w.week, w.age, j, (SELECT count(*) FROM delays d WHERE d.week = w.week AND d.reported AND d.delay <= j) AS c
  FROM weeks w, range(0, 1000) r(j) WHERE j <= w.age),
growth AS (
  SELECT a.j, CASE WHEN sum(a.c) = 0 THEN 1.0 ELSE CAST(sum(b.c) AS DOUBLE) / sum(a.c) END AS g
  FROM known a JOIN known b ON b.week = a.week AND b.j = a.j + 1 GROUP BY 1),
expected AS (
  SELECT w.week, transactions, c AS reported_frauds,
    c * coalesce((SELECT product(g) FROM growth WHERE growth.j >= w.age), 1.0) AS expected_frauds
  FROM weeks w JOIN known k ON k.week = w.week AND k.j = w.age)
SELECT *, expected_frauds / transactions AS expected_rate FROM expected
"""
