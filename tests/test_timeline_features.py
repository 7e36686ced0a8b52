"""Window features on the hand-worked six-row timeline and where timelines are cut."""

import random

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import velocity
from fraudscope.operators.timeline import MINUTE, Timeline, timeline_positions, with_previous
from fraudscope.plans.features import behaviour, library, profile_jobs
from tests.fixtures import at, timeline_table, transactions


def by_id(df, col):
    return {r["transaction_id"]: r[col] for r in df.select("transaction_id", col).collect()}


def test_gap_seconds(spark):
    got = by_id(behaviour.seconds_since_last(timeline_table(spark)), "seconds_since_last_transaction")
    assert got == {"1": 0, "2": 3600, "3": 0, "4": 82800, "5": 3600, "6": 630000}


def test_rolling_24h_frame_excludes_ties(spark):
    out = behaviour.rolling_velocity(timeline_table(spark))
    assert by_id(out, "tx_count_24h") == {"1": 0, "2": 1, "3": 1, "4": 3, "5": 3, "6": 0}
    assert by_id(out, "tx_amount_sum_24h") == {"1": 0, "2": 10, "3": 10, "4": 60, "5": 90, "6": 0}
    assert by_id(out, "unique_merchants_24h") == {"1": 0, "2": 1, "3": 1, "4": 2, "5": 3, "6": 0}


def test_trailing_frame_includes_row_and_earlier_ties(spark):
    out = behaviour.trailing_activity(timeline_table(spark))
    assert by_id(out, "tx_count_24h") == {"1": 1, "2": 2, "3": 3, "4": 3, "5": 2, "6": 1}
    assert by_id(out, "amount_sum_24h") == {"1": 10, "2": 30, "3": 60, "4": 90, "5": 90, "6": 60}


def test_prior_count_includes_window_start(spark):
    out = behaviour.prior_count_24h(timeline_table(spark))
    assert by_id(out, "txn_count_24h") == {"1": 0, "2": 1, "3": 2, "4": 3, "5": 3, "6": 0}


def test_pair_frequency(spark):
    out = behaviour.customer_merchant_frequency(timeline_table(spark))
    assert by_id(out, "customer_merchant_frequency") == {"1": 3, "2": 2, "3": 3, "4": 1, "5": 3, "6": 2}


def test_profile_values(spark):
    tx = timeline_table(spark)
    stats = profile_jobs.customer_amount_stats(tx).first()
    assert stats["customer_amount_mean"] == pytest.approx(35)
    assert stats["customer_amount_median"] == pytest.approx(35)
    assert stats["customer_amount_std"] == pytest.approx(18.7083, abs=1e-4)
    life = profile_jobs.customer_lifetime(tx).first()
    assert life["customer_age_days"] == 8
    assert life["avg_days_between_tx"] == pytest.approx(8 / 7)
    z = by_id(behaviour.customer_zscore(tx), "amount_zscore")
    assert z["6"] == pytest.approx(1.3363, abs=1e-4)
    smoothed = by_id(profile_jobs.attach_customer_stats(tx), "amount_zscore")
    assert smoothed["6"] == pytest.approx(1.2685, abs=1e-4)


def test_one_row_customer_and_constant_amounts(spark):
    tx = transactions(
        spark,
        [
            {"transaction_id": "a", "customer_id": "solo", "merchant_id": "M", "timestamp": at(0), "amount": 5.0},
            {"transaction_id": "b", "customer_id": "flat", "merchant_id": "M", "timestamp": at(0), "amount": 7.0},
            {"transaction_id": "c", "customer_id": "flat", "merchant_id": "M", "timestamp": at(1), "amount": 7.0},
        ],
    )
    assert by_id(behaviour.customer_zscore(tx), "amount_zscore") == {"a": 0.0, "b": 0.0, "c": 0.0}
    assert by_id(profile_jobs.attach_customer_stats(tx), "amount_zscore")["a"] is None


def test_late_night_edge(spark):
    tx = transactions(
        spark,
        [
            {"transaction_id": "a", "customer_id": "C", "merchant_id": "M", "timestamp": at(6 + 59 / 60), "amount": 1.0},
            {"transaction_id": "b", "customer_id": "C", "merchant_id": "M", "timestamp": at(7), "amount": 1.0},
        ],
    )
    assert by_id(behaviour.calendar_features(tx), "is_late_night") == {"a": 1, "b": 0}


def test_impossible_travel(spark):
    tx = transactions(
        spark,
        [
            {"transaction_id": "a", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": 1.0, "latitude": 0.0, "longitude": 0.0},
            {"transaction_id": "b", "customer_id": "C", "merchant_id": "M", "timestamp": at(0.1), "amount": 1.0, "latitude": 1.0, "longitude": 0.0},
            {"transaction_id": "c", "customer_id": "D", "merchant_id": "M", "timestamp": at(0), "amount": 1.0, "latitude": 0.0, "longitude": 0.0},
            {"transaction_id": "d", "customer_id": "D", "merchant_id": "M", "timestamp": at(0), "amount": 1.0, "latitude": 1.0, "longitude": 0.0},
            {"transaction_id": "e", "customer_id": "D", "merchant_id": "M", "timestamp": at(1), "amount": 1.0},
        ],
    )
    out = {r["transaction_id"]: r for r in behaviour.travel_features(tx).collect()}
    assert out["b"]["distance_from_prev"] == pytest.approx(111)
    assert out["b"]["speed"] == pytest.approx(1110)
    assert out["b"]["impossible_travel"] == 1
    assert out["d"]["speed"] == 0 and out["d"]["impossible_travel"] == 0
    assert out["e"]["distance_from_prev"] is None and out["e"]["impossible_travel"] == 0
    assert out["a"]["distance_from_prev"] == 0 and out["c"]["time_since_prev"] == 0


def _spread_timeline(spark):
    rows = []
    for i, h in enumerate([0, 0.5, 3, 30, 30, 31, 200, 201, 500, 500.25, 2000]):
        rows.append({"transaction_id": f"t{i:02d}", "customer_id": "C", "merchant_id": f"M{i % 3}", "timestamp": at(h), "amount": float(i + 1)})
    rows.append({"transaction_id": "other", "customer_id": "D", "merchant_id": "M0", "timestamp": at(2), "amount": 1.0})
    return transactions(spark, rows)


@pytest.mark.parametrize("part_rows", [1, 2, 5, 40])
def test_cutting_timelines_does_not_change_results(spark, part_rows):
    rng = random.Random(part_rows)
    rows = [
        {"transaction_id": f"r{i:03d}", "customer_id": "busy", "merchant_id": rng.choice(["M0", "M1", "M2", None]),
         "timestamp": at(rng.choice([rng.randint(0, 60), rng.uniform(0, 60)])), "amount": rng.choice([None, 0.1, 2.0, 1e9])}
        for i in range(150)
    ]
    tx = _spread_timeline(spark).union(transactions(spark, rows))
    whole = Timeline.build(tx, hours=[1, 24])
    cut = Timeline.build(tx, hours=[1, 24], part_rows=part_rows)
    assert whole.cuts is None and cut.cuts is not None
    sizes = cut.rows.groupBy(*cut.parts, F.floor(F.col("_us") / MINUTE).alias("minute")).count()
    parts = sizes.groupBy(*cut.parts).agg(F.sum("count").alias("n"), F.max("count").alias("most")).collect()
    assert all(p["n"] < part_rows + p["most"] for p in parts)

    def totals(t):
        wanted = {
            f"{of}_{hours}_{with_start}": velocity.Total(of, hours, column, with_start)
            for of, column in (("count", ""), ("sum", "amount"), ("distinct", "merchant_id")) for hours in (1, 24) for with_start in (True, False)
        }
        rows = velocity.with_totals(t, wanted).rows
        return {r["transaction_id"]: tuple(r[name] for name in wanted) for r in rows.collect()}

    assert totals(cut) == totals(whole)

    def prev(t):
        return {r["transaction_id"]: (r["prev__us"], r["prev_amount"]) for r in with_previous(t, ["amount"]).collect()}

    assert prev(cut) == prev(whole)

    def seq(t):
        return {r["transaction_id"]: r["seq"] for r in timeline_positions(t).collect()}

    assert seq(cut) == seq(whole)


def test_totals_equal_a_plain_loop(spark):
    tx = _spread_timeline(spark)
    rows = [(r.transaction_id, r.customer_id, r.merchant_id, r.timestamp.timestamp(), r.amount) for r in tx.collect()]
    for part_rows in (3, 1000):
        tl = Timeline.build(tx, hours=[24, 168], part_rows=part_rows)
        got = {r["transaction_id"]: r for r in velocity.with_rolling(tl, (24, 168)).rows.collect()}
        for hours in (24, 168):
            for tid, customer, _, t, _ in rows:
                frame = [r for r in rows if r[1] == customer and t - hours * 3600 <= r[3] < t]
                found = [got[tid][f"{name}_{hours}h"] for name in ("tx_count", "tx_amount_sum", "unique_merchants")]
                assert found == [len(frame), sum(r[4] for r in frame), len({r[2] for r in frame})]


def test_feature_library_agrees_with_single_features(spark, sf_tiny):
    from fraudscope.plans.common import valid_feed

    tx = valid_feed(spark, sf_tiny)
    assert len(library.FEATURES) == 42
    lib = library.build_features(tx)
    assert lib.count() == tx.count()
    cols = ["tx_count_1h", "tx_amount_sum_24h", "unique_merchants_168h", "velocity_acceleration"]
    renamed = lib.select("transaction_id", "seconds_since_last_transaction", *[F.col(c).alias(f"lib_{c}") for c in cols])
    joined = renamed.join(behaviour.rolling_velocity(tx), "transaction_id")
    for c in cols:
        assert joined.where(F.abs(F.col(f"lib_{c}") - F.col(c)) > 1e-9).count() == 0
    gaps = behaviour.seconds_since_last(tx).withColumnRenamed("seconds_since_last_transaction", "gap")
    diff = renamed.join(gaps, "transaction_id").where(F.abs(F.col("seconds_since_last_transaction") - F.col("gap")) > 1e-9)
    assert diff.count() == 0


def test_bins_are_right_closed(spark):
    from fraudscope.functions.binning import bin_right_closed

    df = spark.createDataFrame([(0.0,), (100.0,), (100.01,), (500.0,), (20000.0,), (-1.0,)], "amount double")
    got = [r[0] for r in df.select(bin_right_closed(F.col("amount"), [0, 100, 500, float("inf")], ["a", "b", "c"])).collect()]
    assert got == [None, "a", "b", "b", "c", None]


def test_coerce_timestamp_and_selection(spark):
    from fraudscope.sources.transactions import coerce_timestamp

    df = spark.createDataFrame([("2024-01-01 06:59:00",), ("nonsense",)], "timestamp string")
    out = coerce_timestamp(df)
    assert str(out.schema["timestamp"].dataType) == "TimestampType()"
    assert out.collect()[1][0] is None
    feats = library.build_features(timeline_table(spark))
    assert library.select_features(feats, n=3).columns == ["transaction_id", "transaction_hour", "is_late_night", "seconds_since_last_transaction"]
