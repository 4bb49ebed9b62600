"""Per-transaction fraud features over each customer's (and merchant's) history.

Skew-safe windows
-----------------
A customer, or the marketplace merchant, may hold a large share of all rows,
so no window here is partitioned by the customer alone.  Rows are split into
time buckets of ``bucket_ms`` (four hours by default) and windows run per
(customer, bucket):

* trailing frames ([t - 5 min, t] counts, [t - 60 min, t] sums) see the tail
  of the previous bucket through *context rows*: copies of the rows that lie
  within ``lookback_ms`` of the next bucket's start, used for the frames and
  then dropped;
* the previous event and "strictly earlier" prefix sums that reach further
  back come from a per-(customer, bucket) summary whose own window runs per
  customer over at most (time span / bucket) rows.

The summary is joined back on (customer, bucket), the key the rows are
already partitioned by, so the large side is shuffled once.  Whole-history
statistics (mean, standard deviation) are map-side combined aggregates that
ride on the same summary.  The result is exact: identical to unbucketed windows
for any bucket length not shorter than the lookback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.columns import haversine_km, log_amount, new_device, odd_hour, utc_date
from fraudlake.operators.joins import checked_broadcast
from fraudlake.operators.quality import SILVER_CTE as _SILVER_CTE
from fraudlake.schema import FEATURE_COLUMNS

# Short enough to spread one customer's history over many tasks, and long enough that
# few rows (those of the last hour of a bucket) are needed twice.
BUCKET_MS = 14_400_000
COUNT_WINDOW_MS = 300_000
SUM_WINDOW_MS = 3_600_000
MONEY_SUM = "decimal(38,4)"


def _ms() -> Column:
    return F.unix_millis("event_ts")


def customer_history(silver: DataFrame, bucket_ms: int = BUCKET_MS,
                     lookback_ms: int = SUM_WINDOW_MS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per Silver row: previous event, trailing frames and strictly-earlier sums.

    Columns added: ``prev_ms, prev_lat, prev_lon`` (previous row by (event_ts,
    txn_id)), ``count_5m``, ``sum_60m`` (decimal), ``before_n, before_s1,
    before_s2`` (count, sum and sum of squares of the customer's amounts
    strictly before, exact decimals) and the customer's whole-history
    ``cust_n, cust_mean, cust_std``; ``carry`` names further Silver columns
    to pass through.  ``silver`` is read twice (the rows, and the map-side
    combined bucket summary), so a derived Silver should be materialized
    first; a stored Silver table is simply scanned twice.
    """
    if bucket_ms < lookback_ms:
        raise ValueError("bucket_ms must be at least lookback_ms")
    amount = F.col("amount")
    carry = tuple(c for c in carry if c not in ("txn_id", "customer_id", "event_ts", "amount",
                                                "lat", "lon"))
    home = silver.select(
        "txn_id", "customer_id", "event_ts", "amount", "lat", "lon", *carry,
        _ms().alias("_ms"), F.floor(_ms() / bucket_ms).alias("_b"),
        F.lit(False).alias("_ctx"))
    # context rows only feed the frames; carried columns are blanked to keep them narrow
    context = (home.filter(F.col("_ms") >= (F.col("_b") + 1) * bucket_ms - lookback_ms)
                   .select(*[F.lit(None).cast(home.schema[c].dataType).alias(c)
                             if c in carry else F.col(c) for c in home.columns])
                   .withColumn("_b", F.col("_b") + 1)
                   .withColumn("_ctx", F.lit(True)))
    rows = home.unionByName(context)

    part = Window.partitionBy("customer_id", "_b")
    by_time = part.orderBy("_ms")
    by_seq = part.orderBy("_ms", "txn_id")
    up_to_now = by_time.rangeBetween(Window.unboundedPreceding, 0)

    def before(length_ms: int):
        """All rows older than the trailing window."""
        return by_time.rangeBetween(Window.unboundedPreceding, -length_ms - 1)

    own = ~F.col("_ctx")
    sq = (amount * amount).cast(MONEY_SUM)
    framed = rows.select(
        "*",
        # a trailing frame is the difference of two growing ones, which Spark keeps up
        # row by row; a sliding frame would be summed anew for every row
        (F.count(F.lit(1)).over(up_to_now)
         - F.count(F.lit(1)).over(before(COUNT_WINDOW_MS))).alias("count_5m"),
        (F.sum(amount).over(up_to_now) - F.coalesce(F.sum(amount).over(before(SUM_WINDOW_MS)), F.lit(0)))
        .cast("decimal(22,2)").alias("sum_60m"),
        F.lag("_ms").over(by_seq).alias("_lag_ms"),
        F.lag("lat").over(by_seq).alias("_lag_lat"),
        F.lag("lon").over(by_seq).alias("_lag_lon"),
        F.sum(F.when(own, 1).otherwise(0))
         .over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("_w_n"),
        F.sum(F.when(own, amount)).over(by_time.rangeBetween(Window.unboundedPreceding, -1))
         .alias("_w_s1"),
        F.sum(F.when(own, sq)).over(by_time.rangeBetween(Window.unboundedPreceding, -1))
         .alias("_w_s2"),
    ).filter(own)

    summary = _bucket_summary(home)
    joined = framed.join(summary, ["customer_id", "_b"], "left")
    first_in_bucket = F.col("_lag_ms").isNull()
    return joined.select(
        "txn_id", "customer_id", "event_ts", "amount", "lat", "lon", *carry,
        F.col("_ms").alias("ts_ms"),
        F.when(first_in_bucket, F.col("_prev")["ms"]).otherwise(F.col("_lag_ms")).alias("prev_ms"),
        F.when(first_in_bucket, F.col("_prev")["lat"]).otherwise(F.col("_lag_lat")).alias("prev_lat"),
        F.when(first_in_bucket, F.col("_prev")["lon"]).otherwise(F.col("_lag_lon")).alias("prev_lon"),
        F.col("count_5m").cast("int").alias("count_5m"),
        F.col("sum_60m"),
        (F.coalesce("_w_n", F.lit(0)) + F.coalesce("_c_n", F.lit(0))).alias("before_n"),
        (F.coalesce("_w_s1", F.lit(0)) + F.coalesce("_c_s1", F.lit(0))).alias("before_s1"),
        (F.coalesce("_w_s2", F.lit(0)) + F.coalesce("_c_s2", F.lit(0))).alias("before_s2"),
        F.col("_t_n").alias("cust_n"),
        (F.col("_t_s1").cast("double") / F.col("_t_n").cast("double")).alias("cust_mean"),
        sample_std(F.col("_t_n"), F.col("_t_s1"), F.col("_t_s2")).alias("cust_std"),
    )


def _bucket_summary(home: DataFrame) -> DataFrame:
    """Per (customer, bucket): the previous bucket's last row, sums over earlier
    buckets and over the whole history.

    The aggregation is combined map-side, so only one partial row per
    (customer, bucket) and task is shuffled, never the rows themselves; the
    per-customer window then runs over at most one row per bucket.
    """
    amount = F.col("amount")
    per_bucket = home.groupBy("customer_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(amount).alias("_s1"),
        F.sum((amount * amount).cast(MONEY_SUM)).alias("_s2"),
        F.max(F.struct(F.col("_ms").alias("ms"), F.col("txn_id").alias("id"),
                       F.col("lat").alias("lat"), F.col("lon").alias("lon"))).alias("_last"))
    # the id has told rows of the same time apart and need not be shuffled any further
    per_bucket = per_bucket.withColumn("_last", F.struct("_last.ms", "_last.lat", "_last.lon"))
    w = Window.partitionBy("customer_id").orderBy("_b")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("customer_id")
    return per_bucket.select(
        "customer_id", "_b",
        F.lag("_last").over(w).alias("_prev"),
        F.sum("_n").over(before).alias("_c_n"),
        F.sum("_s1").over(before).alias("_c_s1"),
        F.sum("_s2").over(before).alias("_c_s2"),
        F.sum("_n").over(whole).alias("_t_n"),
        F.sum("_s1").over(whole).alias("_t_s1"),
        F.sum("_s2").over(whole).alias("_t_s2"))


def spread_numerator(n: Column, s1: Column, s2: Column) -> Column:
    """n * sum(x^2) - sum(x)^2 in exact decimal arithmetic (null on overflow)."""
    return F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), s2), F.try_multiply(s1, s1))


def sample_std(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares; null for n < 2.

    The numerator is exact, so equal values give exactly 0; should it
    overflow, the double formula is used instead.
    """
    num = spread_numerator(n, s1, s2)
    num_d = F.coalesce(num.cast("double"),
                       n.cast("double") * s2.cast("double") - s1.cast("double") * s1.cast("double"))
    var = num_d / (n.cast("double") * (n - 1).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def earlier_label_rate(silver: DataFrame, key: str = "merchant_id",
                       bucket_ms: int = 3_600_000) -> DataFrame:
    """Per row: mean 0/1 label of the key's strictly earlier rows with a label (0 if none)."""
    ms = _ms()
    rows = silver.select("txn_id", key, ms.alias("_ms"),
                         F.floor(ms / F.lit(bucket_ms)).alias("_b"),
                         F.col("is_fraud").isNotNull().cast("int").alias("_has"),
                         F.coalesce(F.col("is_fraud").cast("int"), F.lit(0)).alias("_f"))
    earlier = (Window.partitionBy(key, "_b").orderBy("_ms")
               .rangeBetween(Window.unboundedPreceding, -1))
    within = rows.select("txn_id", key, "_b",
                         F.sum("_has").over(earlier).alias("_w_n"),
                         F.sum("_f").over(earlier).alias("_w_f"))
    per_bucket = rows.groupBy(key, "_b").agg(F.sum("_has").alias("_n"), F.sum("_f").alias("_f"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    chained = per_bucket.select(key, "_b", F.sum("_n").over(before).alias("_c_n"),
                                F.sum("_f").over(before).alias("_c_f"))
    n = F.coalesce("_w_n", F.lit(0)) + F.coalesce("_c_n", F.lit(0))
    f = F.coalesce("_w_f", F.lit(0)) + F.coalesce("_c_f", F.lit(0))
    return (within.join(chained, [key, "_b"], "left")
                  .select("txn_id", F.when(n > 0, f / n).otherwise(F.lit(0.0)).alias("rate_before")))


def merchant_label_rate(silver: DataFrame) -> DataFrame:
    """Per merchant: mean 0/1 label over its labelled rows (null if none is labelled).

    A per-merchant aggregate, combined map-side, so the marketplace merchant
    costs no more than any other.
    """
    return silver.groupBy("merchant_id").agg(
        F.avg(F.col("is_fraud").cast("double")).alias("merchant_fraud_rate"))


def zscore(x: Column, mean: Column, std: Column, n: Column) -> Column:
    """(x - mean) / (std + 0.001); 0 for one row or when all amounts are equal."""
    return (F.when((n <= 1) | (std == 0) | std.isNull(), F.lit(0.0))
            .otherwise((x - mean) / (std + F.lit(0.001))))


def pit_zscore(amount: Column, n: Column, s1: Column, s2: Column) -> Column:
    """z-score against strictly earlier amounts from exact decimal sums.

    Fewer than two earlier rows give 0.  After equal amounts the spread is zero, so
    another amount scores very high: it breaks with all that the customer did before.
    """
    # n times the distance from the mean, in exact arithmetic, so an equal amount gives 0
    distance = F.try_subtract(F.try_multiply(amount, n.cast("decimal(20,0)")), s1).cast("double")
    distance = F.coalesce(distance, amount.cast("double") * n - s1.cast("double"))
    return (F.when(n < 2, F.lit(0.0))
            .otherwise(distance / n / (sample_std(n, s1, s2) + F.lit(0.001))))


def with_movement(hist: DataFrame) -> DataFrame:
    """Adds elapsed hours, distance (km) and speed (km/h) from the previous event."""
    elapsed = (F.col("ts_ms") - F.col("prev_ms")) / F.lit(3_600_000.0)
    dist = F.coalesce(haversine_km("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0))
    return (hist.withColumn("elapsed_hours", elapsed)
                .withColumn("geo_distance_km", dist)
                .withColumn("geo_speed_kmh",
                            F.when(F.col("elapsed_hours") > 0,
                                   F.col("geo_distance_km") / F.col("elapsed_hours"))
                            .otherwise(F.lit(0.0))))


def feature_columns(amount_z: Column, fraud_rate: Column, rounded: bool = True) -> list[Column]:
    """The nine features in model order, from ``with_movement`` rows; the two given ones are kept as they are."""
    def r(c: Column, d: int) -> Column:
        return F.round(c, d) if rounded else c

    return [
        r(log_amount("amount"), 4).alias("log_amount"),
        F.col("count_5m").alias("txn_count_5m"),
        F.col("sum_60m").try_cast("decimal(12,2)").alias("amount_sum_60m"),
        amount_z.alias("amount_z"),
        r(F.col("geo_distance_km"), 2).alias("geo_distance_km"),
        r(F.col("geo_speed_kmh"), 2).alias("geo_speed_kmh"),
        fraud_rate.alias("merchant_fraud_rate"),
        new_device("device_id").alias("new_device"),
        odd_hour("event_ts").alias("odd_hour"),
    ]


def history_features(silver: DataFrame, bucket_ms: int = BUCKET_MS, rounded: bool = True) -> DataFrame:
    """Per Silver row the features that its customer's history gives: all but the merchant's fraud rate.

    ``amount_z`` is the z-score against the whole history, ``amount_z_before`` the one
    against strictly earlier rows.  Store the result to make several feature tables of
    it with ``with_merchant_rate``, so that the history is gone through once.
    """
    full = with_movement(customer_history(silver, bucket_ms,
                                          carry=("merchant_id", "device_id", "is_fraud")))
    z = zscore(F.col("amount").cast("double"), F.col("cust_mean"), F.col("cust_std"), F.col("cust_n"))
    before = pit_zscore(F.col("amount"), F.col("before_n"), F.col("before_s1"), F.col("before_s2"))
    if rounded:
        z, before = F.round(z, 4), F.round(before, 4)
    features = feature_columns(z, F.lit(None).cast("double"), rounded)
    return (full.select("txn_id", "customer_id", "event_ts", "merchant_id", "is_fraud", *features,
                        before.alias("amount_z_before"))
                .drop("merchant_fraud_rate"))


def with_merchant_rate(history: DataFrame, silver: DataFrame, rounded: bool = True,
                       point_in_time: bool = False, with_label: bool = False) -> DataFrame:
    """The feature table (see ``feature_table``) from the ``history_features`` of ``silver``."""
    if point_in_time:
        full = history.join(earlier_label_rate(silver, "merchant_id"), "txn_id")
        full = full.withColumns({"amount_z": F.col("amount_z_before"), "merchant_fraud_rate": F.col("rate_before")})
    else:
        full = history.join(checked_broadcast(merchant_label_rate(silver), materialize=True), "merchant_id", "left")
    if rounded:
        full = full.withColumn("merchant_fraud_rate", F.round("merchant_fraud_rate", 4))
    return full.select("txn_id", "customer_id", "event_ts", *FEATURE_COLUMNS, *(["is_fraud"] if with_label else []))


def feature_table(silver: DataFrame, bucket_ms: int = BUCKET_MS, rounded: bool = True,
                  point_in_time: bool = False, with_label: bool = False) -> DataFrame:
    """The Gold feature table: one row per Silver row, nine features in model order.

    With ``point_in_time`` the z-score and the merchant fraud rate use only
    strictly earlier rows (for training); otherwise they use the whole
    history, as the Gold table does.
    """
    return with_merchant_rate(history_features(silver, bucket_ms, rounded), silver, rounded, point_in_time, with_label)


def point_in_time_features(silver: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Leak-free z-score and merchant fraud rate from strictly earlier rows only."""
    hist = customer_history(silver, bucket_ms)
    z = pit_zscore(F.col("amount"), F.col("before_n"), F.col("before_s1"), F.col("before_s2"))
    rate = earlier_label_rate(silver, "merchant_id")
    return (hist.select("txn_id", z.alias("amount_z_pit"))
                .join(rate, "txn_id")
                .select("txn_id", "amount_z_pit",
                        F.col("rate_before").alias("merchant_fraud_rate_pit")))


def previous_event(silver: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The customer's previous position and the hours since it; null on the first row."""
    hist = with_movement(customer_history(silver, bucket_ms))
    return hist.select("txn_id", "customer_id", "prev_lat", "prev_lon", "elapsed_hours")


def geo_distance(silver: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Kilometres from the previous event; 0 on the first row or a missing position."""
    hist = with_movement(customer_history(silver, bucket_ms))
    return hist.select("txn_id", "customer_id", "geo_distance_km")


def geo_speed(silver: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Implied km/h from the previous event; 0 when no time has passed."""
    hist = with_movement(customer_history(silver, bucket_ms))
    return hist.select("txn_id", "customer_id", "geo_speed_kmh")


def trailing_count(silver: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The customer's rows in [t - 5 min, t], both ends inclusive."""
    hist = customer_history(silver, bucket_ms)
    return hist.select("txn_id", "customer_id", F.col("count_5m").alias("txn_count_5m"))


def trailing_sum(silver: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The customer's spend in [t - 60 min, t]; null if it does not fit decimal(12,2)."""
    hist = customer_history(silver, bucket_ms)
    return hist.select("txn_id", "customer_id",
                       F.col("sum_60m").try_cast("decimal(12,2)").alias("amount_sum_60m"))


def amount_zscore(silver: DataFrame, point_in_time: bool = False,
                  bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The amount standardised against the customer's whole (or strictly earlier) history."""
    hist = customer_history(silver, bucket_ms)
    if point_in_time:
        z = pit_zscore(F.col("amount"), F.col("before_n"), F.col("before_s1"), F.col("before_s2"))
    else:
        z = zscore(F.col("amount").cast("double"), F.col("cust_mean"), F.col("cust_std"),
                   F.col("cust_n"))
    return hist.select("txn_id", "customer_id", z.alias("amount_z"))


def merchant_fraud_rate(silver: DataFrame, point_in_time: bool = False) -> DataFrame:
    """The merchant's mean 0/1 label over all (or strictly earlier) labelled rows."""
    if point_in_time:
        return (earlier_label_rate(silver, "merchant_id")
                .join(silver.select("txn_id", "merchant_id"), "txn_id")
                .select("txn_id", "merchant_id",
                        F.col("rate_before").alias("merchant_fraud_rate")))
    rates = checked_broadcast(merchant_label_rate(silver), materialize=True)
    return (silver.select("txn_id", "merchant_id").join(rates, "merchant_id", "left")
                  .select("txn_id", "merchant_id", "merchant_fraud_rate"))


def customer_profiles(silver: DataFrame) -> DataFrame:
    """Per customer: count, amount mean and spread, last event and position, devices."""
    amount = F.col("amount").cast("double")
    last = F.max(F.struct(F.unix_micros("event_ts").alias("us"), F.col("txn_id").alias("id"),
                          F.col("event_ts").alias("ts"), F.col("lat").alias("lat"),
                          F.col("lon").alias("lon")))
    return (silver.groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("txn_count"),
                       F.avg(amount).alias("amount_mean"),
                       F.stddev_samp(amount).alias("amount_stddev"),
                       last.alias("_last"),
                       F.countDistinct("device_id").alias("device_count"))
                  .select("customer_id", "txn_count", "amount_mean", "amount_stddev",
                          F.col("_last")["ts"].alias("last_event_ts"),
                          F.col("_last")["lat"].alias("last_lat"),
                          F.col("_last")["lon"].alias("last_lon"),
                          "device_count"))


def customer_window_stats(df: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Per customer and sliding window [start, start + size): count, sum, mean, stddev.

    Works on batch and streaming DataFrames alike.
    """
    w = F.window("event_ts", size, slide)
    return (df.groupBy("customer_id", w.alias("w"))
              .agg(F.count(F.lit(1)).alias("txn_count"),
                   F.sum("amount").cast("decimal(22,2)").alias("amount_sum"),
                   F.avg("amount").cast("decimal(16,6)").alias("amount_mean"),
                   F.stddev_samp("amount").alias("amount_stddev"))
              .select("customer_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "txn_count", "amount_sum",
                      "amount_mean", "amount_stddev"))


def burst_customers(hist: DataFrame, min_count: int = 3) -> DataFrame:
    """Customers with rows whose 5-minute count reaches ``min_count``.

    ``hist`` is ``customer_history`` carrying ``is_fraud``.
    """
    bursts = hist.filter(F.col("count_5m") >= min_count)
    return (bursts.groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("burst_rows"),
                       F.max("count_5m").cast("int").alias("max_count_5m"),
                       F.min("event_ts").alias("first_burst_ts"),
                       F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("frauds_in_bursts")))


def feature_drift_daily(features: DataFrame) -> DataFrame:
    """Daily means of the stored Gold features."""
    return (features.groupBy(utc_date("event_ts").alias("event_date"))
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.avg("log_amount").alias("mean_log_amount"),
                         F.avg("txn_count_5m").alias("mean_txn_count_5m"),
                         F.avg("amount_z").alias("mean_amount_z"),
                         F.avg("geo_speed_kmh").alias("mean_geo_speed_kmh"),
                         F.avg("merchant_fraud_rate").alias("mean_merchant_fraud_rate"),
                         F.avg("new_device").alias("share_new_device"),
                         F.avg("odd_hour").alias("share_odd_hour")))


def impossible_travel(features: DataFrame, max_kmh: float = 900.0) -> DataFrame:
    """Report 6: rows whose stored (rounded) speed exceeds ``max_kmh``, fastest first."""
    return (features.filter(F.col("geo_speed_kmh") > max_kmh)
                    .select("customer_id", "txn_id", "event_ts", "geo_distance_km", "geo_speed_kmh")
                    .orderBy(F.col("geo_speed_kmh").desc(), "txn_id"))


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements over the ``txn_events`` view, with plain (unbucketed)
# windows over each customer's whole history.

HISTORY_CTE = _SILVER_CTE + """,
hist AS (
  SELECT *, epoch_ms(event_ts) AS ms,
    lag(lat) OVER seq AS prev_lat, lag(lon) OVER seq AS prev_lon,
    (epoch_ms(event_ts) - lag(epoch_ms(event_ts)) OVER seq) / 3600000.0 AS elapsed_hours,
    count(*) OVER (PARTITION BY customer_id ORDER BY epoch_ms(event_ts)
                   RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW) AS txn_count_5m,
    sum(amount) OVER (PARTITION BY customer_id ORDER BY epoch_ms(event_ts)
                      RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW) AS sum_60m,
    count(*) OVER (PARTITION BY customer_id) AS cust_n,
    avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY customer_id) AS cust_mean,
    stddev_samp(CAST(amount AS DOUBLE)) OVER (PARTITION BY customer_id) AS cust_std,
    avg(CAST(is_fraud AS INTEGER)) OVER (PARTITION BY merchant_id) AS mrate
  FROM silver
  WINDOW seq AS (PARTITION BY customer_id ORDER BY event_ts, txn_id)),
moved AS (
  SELECT *,
    coalesce(2 * 6371.0 * asin(CASE WHEN h > 1 THEN 1.0 ELSE h END), 0.0) AS geo_distance_km
  FROM (SELECT *, sqrt(pow(sin(radians(lat - prev_lat) / 2), 2)
                       + cos(radians(prev_lat)) * cos(radians(lat))
                         * pow(sin(radians(lon - prev_lon) / 2), 2)) AS h FROM hist)),
feat AS (
  SELECT *,
    CASE WHEN elapsed_hours > 0 THEN geo_distance_km / elapsed_hours ELSE 0.0 END AS geo_speed_kmh,
    CASE WHEN cust_n <= 1 OR cust_std = 0 THEN 0.0
         ELSE (CAST(amount AS DOUBLE) - cust_mean) / (cust_std + 0.001) END AS amount_z
  FROM moved),
gold AS (
  SELECT txn_id, customer_id, event_ts,
    round(ln(CAST(amount AS DOUBLE) + 1), 4) AS log_amount,
    CAST(txn_count_5m AS INTEGER) AS txn_count_5m,
    TRY_CAST(sum_60m AS DECIMAL(12,2)) AS amount_sum_60m,
    round(amount_z, 4) AS amount_z,
    round(geo_distance_km, 2) AS geo_distance_km,
    round(geo_speed_kmh, 2) AS geo_speed_kmh,
    round(mrate, 4) AS merchant_fraud_rate,
    CASE WHEN contains(device_id, 'NUEVO') THEN 1 ELSE 0 END AS new_device,
    CASE WHEN hour(event_ts) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS odd_hour,
    is_fraud
  FROM feat)
"""

PREVIOUS_EVENT_SQL = HISTORY_CTE + """
SELECT txn_id, customer_id, prev_lat, prev_lon, elapsed_hours FROM hist
"""

GEO_DISTANCE_SQL = HISTORY_CTE + "SELECT txn_id, customer_id, geo_distance_km FROM moved"

GEO_SPEED_SQL = HISTORY_CTE + "SELECT txn_id, customer_id, geo_speed_kmh FROM feat"

TRAILING_COUNT_SQL = HISTORY_CTE + """
SELECT txn_id, customer_id, CAST(txn_count_5m AS INTEGER) AS txn_count_5m FROM hist
"""

TRAILING_SUM_SQL = HISTORY_CTE + """
SELECT txn_id, customer_id, TRY_CAST(sum_60m AS DECIMAL(12,2)) AS amount_sum_60m FROM hist
"""

AMOUNT_ZSCORE_SQL = HISTORY_CTE + "SELECT txn_id, customer_id, amount_z FROM feat"

MERCHANT_FRAUD_RATE_SQL = HISTORY_CTE + """
SELECT txn_id, merchant_id, mrate AS merchant_fraud_rate FROM hist
"""

GOLD_FEATURES_SQL = HISTORY_CTE + """
SELECT * EXCLUDE (is_fraud) FROM gold
"""

IMPOSSIBLE_TRAVEL_SQL = HISTORY_CTE + """
SELECT customer_id, txn_id, event_ts, geo_distance_km, geo_speed_kmh
FROM gold WHERE geo_speed_kmh > 900 ORDER BY geo_speed_kmh DESC, txn_id
"""

FEATURE_DRIFT_SQL = HISTORY_CTE + """
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS rows,
  avg(log_amount) AS mean_log_amount, avg(txn_count_5m) AS mean_txn_count_5m,
  avg(amount_z) AS mean_amount_z, avg(geo_speed_kmh) AS mean_geo_speed_kmh,
  avg(merchant_fraud_rate) AS mean_merchant_fraud_rate,
  avg(new_device) AS share_new_device, avg(odd_hour) AS share_odd_hour
FROM gold GROUP BY 1
"""

BURST_CUSTOMERS_SQL = HISTORY_CTE + """
SELECT customer_id, count(*) AS burst_rows, CAST(max(txn_count_5m) AS INTEGER) AS max_count_5m,
  min(event_ts) AS first_burst_ts, count(*) FILTER (WHERE is_fraud) AS frauds_in_bursts
FROM hist WHERE txn_count_5m >= 3 GROUP BY 1
"""

POINT_IN_TIME_SQL = _SILVER_CTE + """,
pit AS (
  SELECT txn_id, amount,
    count(*) OVER c AS n, avg(CAST(amount AS DOUBLE)) OVER c AS m,
    stddev_samp(CAST(amount AS DOUBLE)) OVER c AS s,
    avg(CAST(is_fraud AS INTEGER)) OVER (PARTITION BY merchant_id ORDER BY epoch_ms(event_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
  FROM silver
  WINDOW c AS (PARTITION BY customer_id ORDER BY epoch_ms(event_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT txn_id,
  CASE WHEN n < 2 THEN 0.0 ELSE (CAST(amount AS DOUBLE) - m) / (s + 0.001) END
    AS amount_z_pit,
  coalesce(r, 0.0) AS merchant_fraud_rate_pit
FROM pit
"""

CUSTOMER_PROFILES_SQL = _SILVER_CTE + """
SELECT customer_id, count(*) AS txn_count, avg(CAST(amount AS DOUBLE)) AS amount_mean,
  stddev_samp(CAST(amount AS DOUBLE)) AS amount_stddev, max(event_ts) AS last_event_ts,
  arg_max_null(lat, (event_ts, txn_id)) AS last_lat,
  arg_max_null(lon, (event_ts, txn_id)) AS last_lon,
  count(DISTINCT device_id) AS device_count
FROM silver GROUP BY 1
"""

CUSTOMER_WINDOW_STATS_SQL = _SILVER_CTE + """,
w AS (
  SELECT customer_id, amount,
    (epoch_ms(event_ts) // 60000 - k) * 60000 AS start_ms
  FROM silver, range(0, 5) t(k))
SELECT customer_id, make_timestamp(start_ms * 1000) AS window_start,
  make_timestamp((start_ms + 300000) * 1000) AS window_end,
  count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_sum,
  CAST(avg(amount) AS DECIMAL(16,6)) AS amount_mean,
  stddev_samp(CAST(amount AS DOUBLE)) AS amount_stddev
FROM w GROUP BY 1, 2, 3
"""

REFRESH_GOLD_SQL = HISTORY_CTE + """,
chosen AS (
  SELECT txn_id, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE probability IS NOT NULL) WHERE rn = 1),
alerts AS (SELECT s.customer_id FROM silver s JOIN chosen c USING (txn_id)
           WHERE c.probability >= 0.55)
SELECT (SELECT count(*) FROM gold) AS feature_rows,
       (SELECT count(*) FROM alerts) AS alert_rows,
       CAST(30 AS BIGINT) AS daily_rows,
       (SELECT count(*) FROM gold WHERE geo_speed_kmh > 900) AS impossible_travel_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM alerts GROUP BY 1 HAVING count(*) >= 3))
         AS repeat_customers
"""
