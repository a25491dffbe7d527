"""Tests for row numbering, chunking and joins under skew (a third or more of rows on one key)."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from sparklingo.operators import chunks, joins, numbering
from sparklingo.operators.numbering import Numbering, add_row_numbers
from sparklingo.operators.reshape import explode_range
from tests.frames import (
    make_df,
    max_partition_fraction,
    get_query_plan,
    count_shuffles,
    values,
)
from tests.plain import EDGE_CASE_TEXTS


@pytest.fixture
def grouped():
    """Return (id, group, weight) rows sorted by sparse ID, with a hot group and a null group."""
    rng = Random(1)
    ids = sorted(rng.sample(range(-(10**15), 10**15), 600))
    groups = [None, "", *"abcdefgh", *["hot"] * 10]
    return [(key, rng.choice(groups), rng.choice([None, 0, 3, 2**40])) for key in ids]


def create_shuffled_df(spark, rows):
    return make_df(
        spark, "id long, g string, weight long", Random(2).sample(rows, len(rows))
    )


@pytest.mark.parametrize("rows_per_range", [7, 37, 10_000])
def test_row_numbers_and_running_totals_match_reference(
    spark, monkeypatch, grouped, rows_per_range
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", rows_per_range)
    counts, sums, expected = Counter(), Counter(), []
    for _, group, weight in grouped:
        expected.append((counts[group], sums[group]))
        counts[group] += 1
        sums[group] += weight or 0
    numbered_df = add_row_numbers(
        create_shuffled_df(spark, grouped), ["id"], ["g"], totals={"before": "weight"}
    )
    assert values(numbered_df, F.struct("position", "before")) == expected


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("string", [None, *sorted(EDGE_CASE_TEXTS[1:])]),
        ("binary", [bytes([byte]) for byte in range(0, 256, 8)]),
        (
            "double",
            [float("-inf"), *(1 + step * 2**-52 for step in range(30)), float("nan")],
        ),
        ("decimal(38,18)", [Decimal(f"{10**19}.{step:018d}") for step in range(30)]),
        (
            "timestamp",
            [
                datetime(2026, 1, 1, tzinfo=UTC) + timedelta(0, 0, us)
                for us in range(30)
            ],
        ),
    ],
)
def test_row_numbers_follow_sort_order_for_each_key_type(spark, kind, keys):
    df = make_df(spark, f"id long, `the.key` {kind}", reversed(list(enumerate(keys))))
    assert values(add_row_numbers(df, ["the.key"]), "position") == list(
        range(len(keys))
    )


@pytest.mark.parametrize("n_rows", [0, 1, 8])
def test_numbers_empty_and_small_tables(spark, n_rows):
    numbered_df = add_row_numbers(spark.range(n_rows), ["id"])
    assert numbered_df.dtypes == [("id", "bigint"), ("position", "bigint")]
    assert values(numbered_df, "position") == list(range(n_rows))


def test_skewed_group_is_spread_across_partitions_in_one_shuffle(spark):
    numbered_df = add_row_numbers(
        spark.range(20_000).withColumn("g", F.lit("hot")), ["id"], ["g"]
    )
    assert count_shuffles(numbered_df) == 1
    assert max_partition_fraction(numbered_df) < 1 / 3


def test_duplicate_rows_are_spread_across_partitions(spark):
    duplicates_df = spark.range(20_000).select(F.least("id", F.lit(2000)).alias("id"))
    numbered_df = add_row_numbers(duplicates_df, ["id"])
    assert numbered_df.columns == ["id", "position"]
    assert sorted(numbered_df.collect()) == [
        (min(rank, 2000), rank) for rank in range(20_000)
    ]
    assert max_partition_fraction(numbered_df) < 1 / 3


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("key"), "id").repartition(7)
    numbered_df = add_row_numbers(df, ["key"])
    expected = numbered_df.collect()
    # Simulate executor loss by dropping its shuffle output; local mode has a single executor.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.collect() == expected


def test_long_keys_reduce_sample_size_without_changing_row_numbers(spark, monkeypatch):
    monkeypatch.setattr(numbering, "MAX_SAMPLE_BYTES", 50_000)
    text = F.lpad(F.col("id").cast("string"), 1000, "0")
    df = spark.range(500).withColumns({"turn": F.lit(1), "text": text})
    numbered_df = Numbering(df, ["turn"], tie_break=["text"]).rows()
    assert values(numbered_df, "position") == list(range(500))
    assert set(values(numbered_df, F.spark_partition_id())) == {0, 1}


def test_span_preserves_global_row_numbers(spark, monkeypatch, grouped):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 50)
    row_numbering = Numbering(create_shuffled_df(spark, grouped), ["id"], ["g"])
    all_rows = row_numbering.span("rank", 0, 600).collect()
    assert [row.rank for row in all_rows] == list(range(600))
    for start, stop in [(0, 1), (50, 100), (149, 451), (599, 600)]:
        assert row_numbering.span("rank", start, stop).collect() == all_rows[start:stop]


@pytest.mark.parametrize(
    ("n_rows", "size", "last"),
    [
        (0, 20, None),
        (1, 20, (0, 0, 1, 1, "chunk_00000")),
        (40, 20, (1, 20, 40, 20, "chunk_00001")),
        (45, 20, (2, 40, 45, 5, "chunk_00002")),
        (100_001, 1, (100_000, 100_000, 100_001, 1, "chunk_100000")),
    ],
)
def test_chunk_plan_covers_each_row_once(spark, n_rows, size, last):
    plan_df = chunks.plan_chunks(spark.range(n_rows), chunk_size=size)
    assert plan_df.agg(F.zeroifnull(F.sum("n_rows")), F.max(F.struct("*"))).first() == (
        n_rows,
        last,
    )


def test_slices_rows_by_position_and_chunk(spark):
    chunked_df = chunks.assign_chunks(spark.range(0, 70, 10), ["id"], chunk_size=3)
    assert values(chunks.slice_rows(chunked_df, 5, 99), "id") == [50, 60]
    assert values(chunks.slice_rows(chunked_df, 1, 2, by="chunk_no"), "id") == [
        30,
        40,
        50,
    ]
    restored_df = chunks.restore_source_order(chunked_df.repartition(3))
    assert [row.id for row in restored_df.collect()] == values(chunked_df, "id")


def test_rejects_zero_chunk_size(spark):
    with pytest.raises(ValueError):
        chunks.assign_chunks(spark.range(3), ["id"], chunk_size=0)


def test_explode_range_spreads_large_range_across_partitions(spark):
    exploded_df = explode_range(spark.range(1), F.lit(5), F.lit(80_005), "n")
    assert exploded_df.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first() == (
        80_000,
        5,
        80_004,
    )
    assert max_partition_fraction(exploded_df) < 1 / 3


@pytest.mark.parametrize(
    ("nulls_match", "expected"), [(False, [None, "x"]), (True, ["y", "x"])]
)
def test_null_keys_match_only_in_null_safe_join(spark, nulls_match, expected):
    left_df = make_df(spark, "id long, k int", [(0, None), (1, 7)])
    right_df = make_df(spark, "k long, v string", [(7, "x"), (None, "y")])
    joined_df = joins.skew_join(
        left_df, right_df, ["k"], "left", nulls_match=nulls_match
    )
    assert values(joined_df, "v") == expected


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1)
    df = spark.range(0, 40_000, numPartitions=8).withColumn("k", join_key)
    counts_df = df.groupBy("k").count()
    assert max_partition_fraction(df.join(counts_df, "k")) > 0.9
    assert max_partition_fraction(joins.skew_join(df, counts_df, ["k"])) < 1 / 3


def test_broadcasts_only_when_key_count_is_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for n_rows, is_broadcast in [(10, True), (joins.MAX_BROADCAST_KEYS + 1, False)]:
        joined_df = spark.range(5).join(
            joins.broadcast_if_small(spark.range(n_rows), n_rows), "id"
        )
        assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
