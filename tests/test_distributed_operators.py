"""Test that operators designed to avoid large partitions match their naive equivalents."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id

from marginlens import Shop
from marginlens.operators import quantiles, ranking, skew
from marginlens.operators.timeline import SLICE_MICROS, NO_SKEW, SkewProfile, Timeline
from marginlens.sources.tables import literal_table
from tests.helpers import assert_same_rows, index_by, collect_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


def max_partition_fraction(df):
    sizes = Counter(
        row["task"] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("cells", [quantiles.CELLS_PER_REFINEMENT, 8])
def test_quantiles_match_numpy_on_edge_case_distributions(spark, monkeypatch, cells):
    monkeypatch.setattr(quantiles, "CELLS_PER_REFINEMENT", cells)
    rng = np.random.default_rng(1)
    columns = {
        "heavy_tails": rng.standard_cauchy(2000) * 1e6,
        "narrow": 1e9 + rng.random(2000) * 1e-3,
        "mostly_zero": np.where(rng.random(2000) < 0.7, 0, rng.normal(size=2000)),
        "tiny": rng.normal(size=2000) * 1e-200,
    }
    rows = [dict(zip(columns, map(float, values))) for values in zip(*columns.values())]
    names = [*columns, "single", "absent"]
    df = literal_table(
        spark, [*rows, {"single": 4.0}], ", ".join(f"{n} double" for n in names)
    )
    actual = quantiles.exact_quantiles(df, names, PROBABILITIES)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-13, abs=0
        )
    assert actual["single"] == [4.0] * 6
    assert actual["absent"] == [None] * 6


def test_decimal_quantiles_are_exact_beyond_double_precision(spark):
    base = Decimal("9000000000000000")
    rows = [{"x": base + Decimal(cents) / 100} for cents in (1, 2, 3, 10)]
    df = literal_table(spark, rows, "x decimal(18,2)")
    actual = quantiles.exact_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert actual == [base + Decimal("0.0175"), base + Decimal("0.0475")]


def test_row_numbers_are_contiguous_across_partitions(cluster):
    rng = random.Random(2)
    rows = [
        {
            "id": i,
            "group": rng.choice("aaabc"),
            "score": rng.choice([None, 0, 0, rng.random()]),
        }
        for i in range(900)
    ]
    df = literal_table(cluster, rows, "id int, group string, score double")
    numbered = ranking.with_group_row_number(
        df, ["group"], [desc_nulls_last("score"), "id"], "n"
    )
    group_counts = Counter()
    for row in sorted(
        rows, key=lambda r: (r["score"] is None, -(r["score"] or 0), r["id"])
    ):
        group_counts[row["group"]] += 1
        row["n"] = group_counts[row["group"]]
    assert_same_rows(collect_rows(numbered), rows)


def test_detects_hot_keys_in_messy_data_set(spark, data_dirs):
    shop = Shop.open(spark, data_dirs["messy"])
    assert shop.hot_users[:2] == ["U0000000042", "Unknown"]
    assert shop.hot_sessions == ["S0000000042"]
    assert not shop.crowding.has_bursts


def test_salted_joins_distribute_hot_key_and_match_unsalted_joins(cluster):
    keys = ["hot"] * 2000 + [f"k{i}" for i in range(900)] + [None, "once"]
    rows = [{"k": key, "id": row_id} for row_id, key in enumerate(keys)]
    fact_df = literal_table(cluster, rows, "k string, id int")
    dim_keys = ["hot", "once", "childless", *keys[2400:2900]]
    dim_df = literal_table(
        cluster, [{"k": k, "v": k.upper()} for k in dim_keys], "k string, v string"
    )
    hot_keys = ["hot", "once", "childless", "k7", *keys[2390:2420]]

    lookup_joined = skew.salted_lookup_join(fact_df, dim_df, ["k"], hot_keys, ["id"])
    assert_same_rows(
        collect_rows(lookup_joined), collect_rows(fact_df.join(dim_df, "k", "left"))
    )
    child_joined = skew.salted_child_join(dim_df, fact_df, "k", hot_keys, ["id"])
    assert_same_rows(
        collect_rows(child_joined), collect_rows(dim_df.join(fact_df, "k", "left"))
    )
    assert max_partition_fraction(lookup_joined) < 0.3
    assert max_partition_fraction(child_joined) < 0.3


@pytest.mark.parametrize(
    ("crowding", "instants"),
    [
        (NO_SKEW, 600),
        (SkewProfile(["hot", "u1"]), 600),
        (SkewProfile(["hot", "u1"], True), 2),
    ],
    ids=["plain", "hot user", "burst"],
)
def test_timeline_matches_sequential_scan_per_user(cluster, crowding, instants):
    rng = random.Random(3)
    rows = [
        {
            "user_id": rng.choice(["hot", "hot", f"u{rng.randrange(40)}"]),
            "at": (rng.randrange(instants) - 300) * SLICE_MICROS // 4,
            "id": i,
            "x": rng.choice([None, None, rng.randrange(100)]),
        }
        for i in range(900)
    ]
    events = literal_table(cluster, rows, "user_id string, at bigint, id int, x bigint")
    timeline = Timeline(crowding, tie_breaks=["id"])
    with_previous = timeline.with_previous(events, "x")
    previous_by_id = index_by("id", collect_rows(with_previous))
    with_sums = timeline.with_sums(events, {"so_far": col("x")}, {"all": col("x")})
    sums_by_id = index_by("id", collect_rows(with_sums))

    assert len(previous_by_id) == len(sums_by_id) == len(rows)
    history = {}
    for row in sorted(rows, key=lambda r: (r["at"], r["id"])):
        prior_values = history.setdefault(row["user_id"], [])
        assert previous_by_id[row["id"]]["previous_x"] == (
            prior_values[-1] if prior_values else None
        )
        assert sums_by_id[row["id"]]["so_far"] == sum(prior_values)
        prior_values += [] if row["x"] is None else [row["x"]]
    assert all(
        row["all"] == sum(history[row["user_id"]]) for row in sums_by_id.values()
    )
    assert (max_partition_fraction(with_previous) < 0.3) == bool(crowding.hot_users)
