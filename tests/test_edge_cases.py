"""Hand-computed rows for frame bounds, ties, nulls, thresholds and zero denominators."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fraudlake.operators import features as ft
from fraudlake.operators import quality as q
from fraudlake.operators import reports as rp
from fraudlake.schema import MERCHANT_SCHEMA, SILVER_COLUMNS, TXN_SCHEMA

UTC = dt.timezone.utc


def _ts(h, m=0, s=0, ms=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, ms * 1000, tzinfo=UTC)


def txn(txn_id, ts, lat=-12.0, lon=-77.0, amount="10.00", customer="C1", merchant="M1",
        device="DEV-1", fraud=False, channel="POS", mcc=5411):
    # a transaction made up for the test
    return (txn_id, ts, customer, merchant, None, channel, "H", Decimal(amount), "PEN", mcc,
            True, "PE", lat, lon, device, "1.1.1.1", fraud)


def silver_of(spark, rows):
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    return df.withColumn("event_date", F.to_date("event_ts")).select(*SILVER_COLUMNS)


def by_id(df, *cols):
    return {r["txn_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_feature_example_rows(spark):
    rows = [txn("a", _ts(5), 0.0, 0.0, "10.00"), txn("b", _ts(5, 5), 0.0, 1.0, "20.00"),
            txn("c", _ts(6), 0.0, 2.0, "30.00")]
    feats = by_id(ft.feature_table(silver_of(spark, rows)),
                  "log_amount", "txn_count_5m", "amount_sum_60m", "amount_z",
                  "geo_distance_km", "geo_speed_kmh", "odd_hour")
    assert feats["a"] == (2.3979, 1, Decimal("10.00"), -0.9999, 0.0, 0.0, 1)
    assert feats["b"] == (3.0445, 2, Decimal("30.00"), 0.0, 111.19, 1334.34, 1)
    assert feats["c"] == (3.434, 1, Decimal("60.00"), 0.9999, 111.19, 121.3, 0)


@pytest.mark.parametrize("bucket_ms", [3_600_000, 86_400_000, 10 * 86_400_000])
def test_trailing_frame_bounds_and_ties(spark, bucket_ms):
    rows = [txn("a", _ts(10)), txn("b", _ts(10, 5, 0, 1)),                   # 300,001 ms apart
            txn("c", _ts(12), 10.0, 10.0), txn("d", _ts(12), -10.0, -10.0)]  # same millisecond
    hist = ft.with_movement(ft.customer_history(silver_of(spark, rows), bucket_ms))
    got = by_id(hist, "count_5m", "geo_speed_kmh")
    assert got["a"][0] == 1 and got["b"][0] == 1
    assert got["c"][0] == 2 and got["d"][0] == 2
    assert got["d"][1] == 0.0  # the later of two simultaneous distant events


def test_null_position_zeroes_two_distances(spark):
    rows = [txn("a", _ts(1), 0.0, 0.0), txn("b", _ts(2), None, None), txn("c", _ts(3), 1.0, 1.0)]
    got = by_id(ft.with_movement(ft.customer_history(silver_of(spark, rows))), "geo_distance_km")
    assert got == {"a": (0.0,), "b": (0.0,), "c": (0.0,)}


def test_antipodal_points(spark):
    rows = [txn("a", _ts(1), 0.0, 0.0), txn("b", _ts(2), 0.0, 180.0)]
    got = by_id(ft.with_movement(ft.customer_history(silver_of(spark, rows))), "geo_distance_km")
    assert got["b"][0] == pytest.approx(20015.09, abs=0.01)


def test_zscore_zero_for_single_row_and_equal_amounts(spark):
    rows = [txn("a", _ts(1), customer="C1"),
            txn("b", _ts(1), customer="C2", amount="0.10"), txn("c", _ts(2), customer="C2",
                                                                amount="0.10"),
            txn("d", _ts(3), customer="C2", amount="0.10")]
    feats = by_id(ft.feature_table(silver_of(spark, rows), rounded=False), "amount_z")
    assert all(v == (0.0,) for v in feats.values())
    pit = by_id(ft.point_in_time_features(silver_of(spark, rows)), "amount_z_pit")
    assert all(v == (0.0,) for v in pit.values())


def test_zscore_after_equal_amounts_shows_the_jump(spark):
    rows = [txn("a", _ts(1)), txn("b", _ts(2)), txn("c", _ts(3), amount="500.00"), txn("d", _ts(4), customer="C2")]
    got = by_id(ft.point_in_time_features(silver_of(spark, rows)), "amount_z_pit")
    assert got["c"][0] == pytest.approx(490_000)
    assert got["a"] == got["b"] == got["d"] == (0.0,)


def test_new_device_marker(spark):
    df = spark.createDataFrame([(None,), ("dev-nuevo",), ("DEV-NUEVO-1",)], "d string")
    assert [r[0] for r in df.select(ft.new_device("d")).collect()] == [0, 0, 1]


def test_impossible_travel_is_strict_on_rounded_speed(spark):
    feats = spark.createDataFrame(
        [("C1", "a", _ts(1), 10.0, 900.0), ("C1", "b", _ts(2), 10.0, 900.01)],
        "customer_id string, txn_id string, event_ts timestamp, geo_distance_km double, "
        "geo_speed_kmh double")
    assert [r.txn_id for r in ft.impossible_travel(feats).collect()] == ["b"]


def test_top_merchants_tie_break_and_unknown_merchant(spark):
    rows = [txn(f"t{i}", _ts(1), merchant=f"M{i:02d}", fraud=True, amount="5.00") for i in range(11)]
    rows.append(txn("x", _ts(1), merchant="GHOST", fraud=True, amount="99.00"))
    silver = silver_of(spark, rows)
    merchants = spark.createDataFrame([(f"M{i:02d}", f"Shop {i}", 5411, "PE") for i in range(11)],
                                      MERCHANT_SCHEMA)
    top = [r.merchant_id for r in rp.top_fraud_merchants(silver, merchants).collect()]
    assert top == [f"M{i:02d}" for i in range(10)]
    cat = rp.fraud_rate_by_category(silver, merchants, "2024-01-31").collect()
    assert [(r.mcc, r.total_transactions) for r in cat] == [(5411, 11)]


def test_silver_keeps_one_copy_and_rejects_with_reasons(spark):
    rows = [txn("dup", _ts(2), amount="7.00"), txn("dup", _ts(1), amount="9.00"),
            txn("dup", _ts(1), amount="8.00"),
            txn("neg", _ts(1), amount="-1.00"), txn("chan", _ts(1), channel="KIOSK"),
            txn("lat", _ts(1), lat=91.0), txn("pad", _ts(1), channel=" pos ")]
    bronze = silver_of(spark, rows)
    silver, rejected = q.build_silver(bronze)
    kept = by_id(silver, "amount", "channel")
    assert kept == {"dup": (Decimal("8.00"), "POS"), "pad": (Decimal("10.00"), "POS")}
    reasons = by_id(rejected, "reason")
    assert reasons == {"neg": ("negative_amount",), "chan": ("bad_channel",),
                       "lat": ("bad_position",)}


def test_channel_rules_are_idempotent(spark):
    rows = [txn("a", _ts(1), channel="ECOMMERCE"), txn("b", _ts(1), channel="POS")]
    df = silver_of(spark, rows).withColumn("terminal_id", F.lit("TERM-101"))
    once = q.apply_channel_rules(df)
    twice = q.apply_channel_rules(once)
    got = by_id(once, "terminal_id", "card_present")
    assert got == {"a": (None, False), "b": ("TERM-101", True)}
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("bucket_ms", [3_600_000, ft.BUCKET_MS, 86_400_000])
def test_bucketed_windows_equal_brute_force(spark, bucket_ms):
    """Random histories: bucketed frames equal a direct per-row computation."""
    rnd = random.Random(7)
    rows, t0 = [], 1_704_067_200_000
    for i in range(400):
        cust = rnd.choice(["C1", "C1", "C1", "C2", "C3"])  # one hot customer
        ms = t0 + rnd.randrange(0, 3 * 86_400_000, rnd.choice([1, 1000, 60_000]))
        amt = f"{rnd.randrange(0, 50000) / 100:.2f}"
        rows.append(txn(f"t{i:04d}", dt.datetime.fromtimestamp(ms / 1000, UTC), amount=amt,
                        customer=cust, lat=rnd.choice([None, -12.0 + rnd.random()])))
    silver = silver_of(spark, rows)
    hist = ft.customer_history(silver, bucket_ms)
    got = by_id(hist, "count_5m", "sum_60m", "prev_ms", "before_n", "before_s1")
    recs = [(r[0], r[2], int(r[1].timestamp() * 1000), Decimal(r[7])) for r in rows]
    for tid, cust, ms, amt in recs:
        mine = [(m, a, t) for t, c, m, a in recs if c == cust]
        count = sum(1 for m, _, _ in mine if ms - 300_000 <= m <= ms)
        total = sum(a for m, a, _ in mine if ms - 3_600_000 <= m <= ms)
        earlier = [(m, t) for m, _, t in mine if (m, t) < (ms, tid)]
        prev = max(earlier)[0] if earlier else None
        before = [a for m, a, _ in mine if m < ms]
        assert got[tid][0] == count
        assert got[tid][1] == total
        assert got[tid][2] == prev
        assert got[tid][3] == len(before)
        assert Decimal(got[tid][4]) == sum(before, Decimal(0))


@pytest.mark.parametrize("bucket_ms", [600_000, 14_400_000])
def test_card_bursts_chain_across_time_buckets(spark, bucket_ms):
    from fraudlake.operators.bursts import card_testing_bursts
    rng = random.Random(5)
    rows = [(f"c{rng.randrange(3)}", f"t{i:04}", rng.randrange(40_000) * 1000, f"m{rng.choice('aaaaabbcde')}")
            for i in range(700)]
    rows += [("c9", "u1", 0, "ma"), ("c9", "u2", 600_000, "mb"), ("c9", "u3", 600_000, "mc"),  # just within
             ("c8", "v1", 0, "ma"), ("c8", "v2", 1, "mb"), ("c8", "v3", 600_001, "mc"),  # just outside
             (None, "w1", 0, "ma"), (None, "w2", 0, "mb"), (None, "w3", 0, "mc")]
    want = set()
    for card in {r[0] for r in rows} - {None}:
        mine = sorted((ms, txn, merchant) for c, txn, ms, merchant in rows if c == card)
        hot = []  # every hot set: the rows of the ten minutes from some row on
        for start, _, _ in mine:
            inside = [r for r in mine if start <= r[0] <= start + 600_000]
            if len({m for _, _, m in inside}) >= 3:
                hot.append({t for _, t, _ in inside})
        while hot:
            burst = hot.pop()
            while linked := [h for h in hot if h & burst]:
                burst = burst.union(*linked)
                hot = [h for h in hot if h not in linked]
            found = [r for r in mine if r[1] in burst]
            want.add((card, found[0][0], found[-1][0], len(found), len({m for _, _, m in found}),
                      tuple(int(t[1:]) for _, t, _ in found)))
    silver = (spark.createDataFrame(rows, "card_hash string, txn_id string, ms long, merchant_id string")
              .select("card_hash", "txn_id", "merchant_id", F.timestamp_millis("ms").alias("event_ts"),
                      F.substring("txn_id", 2, 9).cast("decimal(12,2)").alias("amount")))
    got = {(r.card_hash, r.first, r.last, r.transactions, r.merchants, tuple(int(a) for a in r.amounts))
           for r in card_testing_bursts(silver, bucket_ms=bucket_ms)
           .select("*", F.unix_millis("first_ts").alias("first"), F.unix_millis("last_ts").alias("last")).collect()}
    assert got == want and len(want) > 5
