import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_same_rows, configured, physical_plan
from tripleweave.operators.changelog import join_as_of, latest_per_key
from tripleweave.operators.frames import constant_table
from tripleweave.operators.joins import grid_join, filter_overlapping_pairs, skew_join
from tripleweave.operators.ranking import rank_per_key, top_per_key

# Lower the thresholds so that a few thousand rows trigger the same join plans as terabyte-scale data.
LARGE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS payload"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    def run_join(join):
        df = (
            join(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
        )
        return df.collect(), physical_plan(df)

    with configured(spark, LARGE_JOIN_CONF):
        baseline_rows, baseline_plan = run_join(
            lambda left_df, right_df, on: left_df.join(right_df, on)
        )
        rows, plan = run_join(skew_join)
    assert "skew=true" in plan and "skew=true" not in baseline_plan
    assert_same_rows(rows, baseline_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = constant_table(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right_df = constant_table(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, y int"
    )
    assert_same_rows(
        skew_join(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side, int on the other"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_grid_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df = spark.range(500).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 400 THEN -1 ELSE id END AS key", "id AS x"
    )
    right_df = spark.range(450).selectExpr("if(id < 200, 0, id) AS key", "id AS y")
    with configured(spark, LARGE_JOIN_CONF):
        joined_df = grid_join(left_df, right_df, "key", cell_rows=20)
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert largest_task_share(joined_df) < 0.15


def test_filter_overlapping_pairs_keeps_pairs_with_a_common_item(spark):
    rng = random.Random(1)
    left, right = (
        {key: set(rng.sample(range(30), rng.randrange(7))) for key in range(15)}
        for _ in range(2)
    )
    pairs = [(a, b) for a in left for b in right if rng.random() < 0.7]
    overlapping_df = filter_overlapping_pairs(
        constant_table(spark, pairs, "left int, right int"),
        constant_table(
            spark,
            [(key, item) for key in left for item in left[key]],
            "left int, item int",
        ),
        constant_table(
            spark,
            [(key, item) for key in right for item in right[key]],
            "right int, item int",
        ),
    )
    assert_same_rows(overlapping_df, [(a, b) for a, b in pairs if left[a] & right[b]])


def test_top_per_key_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(
        top_per_key(skewed, ["key"], ["payload"], 3)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rank_per_key_handles_key_spanning_multiple_partitions(spark, skewed):
    payloads = defaultdict(list)
    for key, payload in skewed.collect():
        payloads[key].append(payload)
    with configured(spark, LARGE_JOIN_CONF):
        assert_same_rows(
            rank_per_key(skewed, "key", [desc("payload")]),
            [
                (key, text, rank)
                for key in payloads
                for rank, text in enumerate(sorted(payloads[key])[::-1], 1)
            ],
        )


def test_latest_per_key_returns_one_complete_row_and_ranks_nulls_lowest(spark):
    changelog = [
        *[("newest", 1, "z"), ("newest", 2, None), ("newest", None, "zz")],
        *[("tie", 1, "～"), ("tie", 1, "📦"), ("tie", 1, None)],
        *[("undated", None, None), ("undated", None, None)],
    ]
    changelog_df = constant_table(
        spark, changelog, "key string, time int, name string"
    ).repartition(3)
    assert_same_rows(
        latest_per_key(changelog_df, ["key"], ["time", "name"]),
        [("newest", 2, None), ("tie", 1, "📦"), ("undated", None, None)],
    )


@pytest.mark.parametrize("origin", [datetime(2026, 3, 8), datetime(1969, 12, 31, 20)])
def test_join_as_of_matches_brute_force_lookup(spark, origin):
    rng = random.Random(2)

    def random_time():
        return (
            origin + timedelta(minutes=20 * rng.randrange(30))
            if rng.random() > 0.05
            else None
        )

    changelog = [
        (rng.randrange(5), random_time(), rng.choice("abc")) for _ in range(40)
    ]
    events = [(rng.randrange(6), random_time()) for _ in range(300)]

    def get_version_as_of(key, at):
        versions = [
            (since, value)
            for k, since, value in changelog
            if k == key and since and at and since <= at
        ]
        return max(versions, default=(None, None))

    joined_df = join_as_of(
        constant_table(spark, events, "key int, at timestamp_ntz"),
        constant_table(spark, changelog, "key int, since timestamp_ntz, value string"),
        keys=["key"],
        event_time="at",
        version_time="since",
        values=["value"],
    )
    assert_same_rows(
        joined_df, [(*event, *get_version_as_of(*event)) for event in events]
    )
