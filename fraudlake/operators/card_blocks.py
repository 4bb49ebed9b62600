"""What blocking cards after an alert would have stopped, and what it would have refused.

An alert outside any block starts one: its transaction and all others of the card are
refused for some hours.  Blocks of a card follow one another, so they are found in time
order, from one block's end to the next alert.  Only alerts take that path, at most one
per card and moment; transactions meet the finished blocks in a join by card and day.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.columns import TIER_HIGH, TIER_LOW, TIER_MEDIUM, risk_tier, safe_ratio
from fraudlake.operators.alerts import ALERTS_CTE
from fraudlake.sources.tables import stored

TIERS = [TIER_LOW, TIER_MEDIUM, TIER_HIGH]
HOUR = 3_600_000_000  # microseconds
BLOCKS = "card_hash string, min_tier string, block_hours int, start long, first_id string"


def find_blocks(alerts: DataFrame, hours: list[int]) -> DataFrame:
    """The blocks of every card under each policy, from (card_hash, us, txn_id, risk_tier).

    A task reads a card's alerts as a sorted stream and remembers nothing but the end of
    its current blocks.  It jumps from block to block, so its work depends on their
    number and not on that of the alerts within them.
    """
    policies = [(tier, h) for tier in range(len(TIERS)) for h in hours]
    names, hour, schema = TIERS, HOUR, pa.schema(
        [("card_hash", pa.string()), ("min_tier", pa.string()), ("block_hours", pa.int32()),
         ("start", pa.int64()), ("first_id", pa.string())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ends = None, {}
        for batch in batches:
            cards, moments, *ids = (c.to_pylist() for c in batch.columns)
            counting = [[i for i, txn in enumerate(column) if txn is not None] for column in ids]
            times = [[moments[i] for i in places] for places in counting]
            found, first = [], 0
            while first < len(cards):
                last = bisect_right(cards, cards[first], first)
                if cards[first] != current:
                    current, ends = cards[first], dict.fromkeys(policies, -2**63)
                for tier, length in policies:
                    at = bisect_left(counting[tier], first)
                    stop = bisect_left(counting[tier], last)
                    while (at := bisect_right(times[tier], ends[tier, length], at, stop)) < stop:
                        start = times[tier][at]
                        ends[tier, length] = start + length * hour
                        found.append((current, names[tier], length, start, ids[tier][counting[tier][at]]))
                first = last
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 5, schema)],
                                  schema=schema)

    level = F.array_position(F.lit(TIERS), F.col("risk_tier")) - 1
    moments = alerts.groupBy("card_hash", "us").agg(
        *[F.min(F.when(level >= i, F.col("txn_id"))).alias(f"first_{i}") for i in range(len(TIERS))])
    ordered = moments.repartition("card_hash").sortWithinPartitions("card_hash", "us")
    return ordered.mapInArrow(follow, BLOCKS)


def simulate_blocks(scored: DataFrame, hours: list[int], threshold: float = 0.55) -> DataFrame:
    """One row per lowest tier that counts and length of a block: what it stops and refuses.

    ``scored`` holds transactions with their ``probability`` and is read several times.
    Transactions without a card cannot be blocked.  Unlabelled ones are neither stopped
    frauds nor refused good purchases.
    """
    rows = scored.filter(F.col("card_hash").isNotNull()).withColumn("us", F.unix_micros("event_ts"))
    alerts = rows.filter(F.col("probability") >= threshold).select(
        "card_hash", "us", "txn_id", risk_tier(F.round("probability", 4)).alias("risk_tier"))
    blocks = stored(find_blocks(alerts, hours))
    policy = ["min_tier", "block_hours"]

    def day(us):
        return F.floor(us / (24 * HOUR))

    end = F.col("start") + F.col("block_hours") * F.lit(HOUR)
    by_day = blocks.withColumn("end", end).withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end")))))
    after_start = (F.col("us") > F.col("start")) | ((F.col("us") == F.col("start")) & (F.col("txn_id") >= F.col("first_id")))
    refused = (rows.select("card_hash", "us", "txn_id", "amount", "is_fraud", day(F.col("us")).alias("day"))
               .join(by_day, ["card_hash", "day"]).filter((F.col("us") <= F.col("end")) & after_start))
    fraud = F.col("is_fraud")
    sums = refused.groupBy(*policy).agg(
        F.count_if(fraud).alias("stopped_frauds"), F.sum(F.when(fraud, F.col("amount"))).alias("stopped_amount"),
        F.count_if(~fraud).alias("refused_good"), F.sum(F.when(~fraud, F.col("amount"))).alias("refused_good_amount"))

    spark = scored.sparkSession
    policies = spark.createDataFrame([(t, h) for t in TIERS for h in hours], "min_tier string, block_hours int")
    started = blocks.groupBy(*policy).agg(F.count("*").alias("blocks"))
    frauds = scored.agg(F.count_if(fraud).alias("frauds"))  # one row
    result = policies.join(started, policy, "left").join(sums, policy, "left").join(F.broadcast(frauds)).fillna(
        0, ["blocks", "stopped_frauds", "refused_good"])

    def money(name):
        return F.coalesce(name, F.lit(0)).cast("decimal(22,2)").alias(name)

    return result.select(*policy, "blocks", "stopped_frauds", money("stopped_amount"), "refused_good",
                         money("refused_good_amount"), safe_ratio("stopped_frauds", "frauds").alias("stopped_share"))


# Blocks by following each alert to the first one after its block, from a card's first alert on.
SIMULATED_BLOCKS_SQL = ALERTS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """,
policies AS (
  SELECT * FROM (VALUES ('BAJO', 0.0), ('MEDIO', 0.7), ('ALTO', 0.85)) t(min_tier, lowest),
                (VALUES (1), (24), (168)) h(block_hours)),
counting AS (
  SELECT min_tier, block_hours, card_hash, event_ts, min(txn_id) AS txn_id, event_ts + to_hours(block_hours) AS until
  FROM tiered t JOIN silver s USING (txn_id) JOIN policies p ON t.probability >= p.lowest
  GROUP BY min_tier, block_hours, card_hash, event_ts),
followed AS (
  SELECT a.*, b.event_ts AS next_ts FROM counting a ASOF LEFT JOIN counting b
    ON a.min_tier = b.min_tier AND a.block_hours = b.block_hours AND a.card_hash = b.card_hash AND a.until < b.event_ts),
blocks AS (
  (SELECT * FROM followed
   QUALIFY row_number() OVER (PARTITION BY min_tier, block_hours, card_hash ORDER BY event_ts) = 1)
  UNION ALL
  SELECT f.* FROM blocks b JOIN followed f ON f.min_tier = b.min_tier AND f.block_hours = b.block_hours
    AND f.card_hash = b.card_hash AND f.event_ts = b.next_ts),
refused AS (
  SELECT min_tier, block_hours, is_fraud, amount FROM blocks b JOIN silver s
    ON s.card_hash = b.card_hash AND s.event_ts <= b.until
    AND (s.event_ts > b.event_ts OR (s.event_ts = b.event_ts AND s.txn_id >= b.txn_id)))
SELECT min_tier, block_hours,
  (SELECT count(*) FROM blocks b WHERE b.min_tier = p.min_tier AND b.block_hours = p.block_hours) AS blocks,
  count(*) FILTER (is_fraud) AS stopped_frauds, coalesce(sum(amount) FILTER (is_fraud), 0) AS stopped_amount,
  count(*) FILTER (NOT is_fraud) AS refused_good, coalesce(sum(amount) FILTER (NOT is_fraud), 0) AS refused_good_amount,
  count(*) FILTER (is_fraud) / nullif((SELECT count(*) FROM silver WHERE is_fraud), 0) AS stopped_share
FROM policies p LEFT JOIN refused USING (min_tier, block_hours) GROUP BY 1, 2
"""
