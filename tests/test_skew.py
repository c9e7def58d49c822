"""Tests that ranking and joins stay correct and evenly partitioned on large, skewed data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    length,
    pmod,
    spark_partition_id,
    when,
)

from fieldfuse import runtime
from fieldfuse.models.examples import attach_images
from fieldfuse.operators import joins, ranking
from tests.helpers import assert_same_rows, collect_by_key, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in group `hot`, a quarter in the null group and the rest in small groups."""
    group = when(col("id") % 2 == 0, "hot").when(
        col("id") % 4 == 1, format_string("g%d", col("id") % 400)
    )
    return spark.range(4000).withColumn("grp", group)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and auto-broadcast to mimic plans for large tables, which are neither coalesced nor broadcast."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df):
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_shuffled_positions_are_a_permutation_of_each_group(skewed):
    rows = ranking.shuffled_positions(skewed, ["grp"], "id", 42, "test").collect()
    group_sizes = Counter(row.grp for row in rows)
    assert group_sizes["hot"] == 2000 and group_sizes[None] == 1000
    assert all(
        row.pool == group_sizes[row.grp] and 1 <= row.position <= row.pool
        for row in rows
    )
    assert len({(row.grp, row.position) for row in rows}) == 4000


def test_shuffled_positions_depend_only_on_seed(skewed, monkeypatch):
    def collect_positions(df, seed):
        return collect_by_key(
            "id", ranking.shuffled_positions(df, ["grp"], "id", seed, "test")
        )

    expected = collect_positions(skewed, 42)
    assert collect_positions(skewed, 43) != expected
    monkeypatch.setattr(ranking, "MAX_BUCKETS", 3)
    assert collect_positions(skewed.orderBy(desc("id")).repartition(5), 42) == expected


def test_ranking_distributes_hot_group_across_partitions(skewed, fixed_partitions):
    hot_df = skewed.filter("grp = 'hot'")
    assert (
        largest_task_share(
            ranking.shuffled_positions(hot_df, ["grp"], "id", 42, "test")
        )
        < 0.3
    )
    assert (
        largest_task_share(
            ranking.ordered_positions(
                hot_df.withColumn("id", F.pow(1.1, "id")), [], "id"
            )
        )
        < 0.3
    )


def test_ordered_positions_handle_ids_beyond_double_precision(spark):
    ids = [-(2**63), *range(-5, 200), *range(2**62, 2**62 + 300), 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in reversed(ids)], "id bigint")
    ranked = ranking.ordered_positions(df, [], "id", section=pmod("id", 3))
    assert [row.id for row in ranked.orderBy("position").collect()] == sorted(
        ids, key=lambda value: (value % 3, value)
    )


def test_ties_share_a_rank(spark):
    scores = [1.0, 0.5, 0.5, 0.500000001, 0.25, *[0.0] * 40]
    ranked = ranking.rank_descending(
        spark.createDataFrame(enumerate(scores), "id int, score double"), "score", "id"
    )
    assert {row.id: row["rank"] for row in ranked.collect()} == {
        row_id: 1 + sum(other > score for other in scores)
        for row_id, score in enumerate(scores)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_splits_hot_keys(
    skewed, fixed_partitions, how
):
    lookup = (
        skewed.select("grp")
        .distinct()
        .filter("grp != 'g3'")
        .withColumn("size", length("grp"))
    )
    unsalted = skewed.join(lookup, "grp", how)
    salted = joins.join_lookup(skewed, lookup, "grp", "id", how, rows_per_salt=50)
    assert_same_rows(salted.collect(), unsalted.collect())
    assert largest_task_share(salted) < 0.3 < 0.5 <= largest_task_share(unsalted)


def test_attach_images_splits_hot_key_even_when_samples_are_broadcastable(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "SPREAD_BYTES_PER_CORE", 0)
    images = spark.range(0, 99, 1, 1).selectExpr(
        "string(id) image_path", "1 height", "1 width", "X'010203' pixels"
    )
    samples = spark.range(60_000).selectExpr(
        "id sample_id", "string(if(id < 100, id, 7)) image_path"
    )
    joined = attach_images(samples, images)
    assert collect_by_key("sample_id", joined).keys() == set(range(60_000)) - {99}
    assert largest_task_share(joined) < 0.3


def test_join_lookup_does_not_broadcast_based_on_size_estimate(skewed):
    for rows_per_salt in (50, 10**6):
        joined = joins.join_lookup(
            skewed,
            skewed.select("grp").distinct(),
            "grp",
            "id",
            rows_per_salt=rows_per_salt,
        )
        assert "Broadcast" not in get_executed_plan(joined)


def test_only_small_join_sides_are_broadcast(spark, monkeypatch):
    large_df = spark.range(10**12)
    assert "BroadcastHashJoin" not in get_executed_plan(
        large_df.join(joins.broadcast_if_small(large_df), "id")
    )

    filtered_df = spark.range(10**7).filter("id % 1000000 = 0")
    assert "BroadcastHashJoin" in get_executed_plan(
        large_df.join(joins.materialize_join_side(filtered_df), "id")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in get_executed_plan(
        large_df.join(joins.materialize_join_side(filtered_df), "id")
    )


def test_image_prefilter_skips_shuffle_when_most_images_are_referenced(
    spark, monkeypatch
):
    def count_retained_images(n_referenced):
        images, references = (
            spark.range(n).toDF("image_path") for n in (100, n_referenced)
        )
        return joins.prefilter_referenced_images(
            images, references.union(references)
        ).count()

    assert count_retained_images(95) == 95
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert (count_retained_images(50), count_retained_images(95)) == (50, 100)
