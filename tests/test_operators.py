import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from meterline import settings
from meterline.operators.borders import RangeBoundaries
from meterline.operators.grouping import top_n_per_group, latest_per_key
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import (
    descending,
    nulls_last,
    with_adjacent_value,
    with_row_number,
    with_running_totals,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    get_physical_plan,
    collect_tuples,
)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(collect_column(df, spark_partition_id()))
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def one_hot_key(spark, configure):
    """Return a skewed DataFrame of 40,000 rows, half of which have key 0."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(0, 40_000, 1, 16).withColumn(
        "key", col("id") % 2 * (col("id") % 1000)
    )


@pytest.mark.usefixtures("any_limits")
def test_running_totals_restart_in_each_group(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, "", "rare"]
    rows = [
        (rng.choice(groups), key, rng.randint(-3, 9))
        for key in rng.sample(range(900), 500)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (repr(r[0]), r[1])), lambda r: r[0]
    ):
        group_rows = list(group)
        sums = list(accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]

    df = make_df(spark, "zone string, key int, net_weight int", rows)
    assert_same_rows(
        with_running_totals(df, ["net_weight"], ["key"], ["zone"]), expected
    )


@pytest.mark.usefixtures("any_limits")
def test_row_numbers_follow_mixed_sort_directions_and_output_is_sorted(spark):
    numbers = [None, 3.5, 0.0, -1.0]
    texts = ["", "B", "a", "\N{FULLWIDTH TILDE}", "\N{TAXI}", None]
    sorted_rows = [(number, text) for number in numbers for text in texts]
    df = make_df(
        spark, "number double, text string", random.Random(2).sample(sorted_rows, 24)
    )

    numbered_df = with_row_number(
        df, "place", [descending("number"), *nulls_last("text")]
    )
    assert collect_tuples(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.usefixtures("any_limits")
def test_lag_crosses_partition_boundaries(spark):
    values = sorted(random.Random(3).sample(range(10**9), 300))
    df = make_df(spark, "value long", [(value,) for value in reversed(values)])
    lag_df = with_adjacent_value(df, "previous", col("value"), ["value"])
    assert_same_rows(lag_df, zip(values, [None, *values]))


@pytest.mark.usefixtures("any_limits")
def test_lead_stays_within_group_and_preserves_nulls(spark):
    sizes = {"hot": 90, None: 7, "single": 1}
    rows = [(key, n, n % 3 or None) for key, size in sizes.items() for n in range(size)]
    expected = [
        (k, n, v, ((n + 1) % 3 or None) if n + 1 < sizes[k] else None)
        for k, n, v in rows
    ]
    df = make_df(spark, "key string, n int, value int", rows)
    lead_df = with_adjacent_value(
        df, "next", col("value"), ["n"], ["key"], following=True
    )
    assert_same_rows(lead_df, expected)


def test_row_numbering_splits_skewed_group_across_partitions(one_hot_key, configure):
    configure(settings.TASK_MIN_ROWS, 1_000)
    assert (
        get_max_partition_fraction(
            with_row_number(one_hot_key, "place", ["id"], ["key"])
        )
        < 0.2
    )


def test_values_are_bucketed_by_range_boundaries(spark):
    boundaries = RangeBoundaries.collect(
        make_df(spark, "at int", [(30,), (10,), (None,), (20,), (20,)])
    )
    df = make_df(spark, "value int", [(None,), (9,), (10,), (19,), (20,), (30,), (31,)])
    assert len(boundaries) == 3
    assert collect_column(boundaries.place(df, col("value"), "cell"), "cell") == [
        0,
        0,
        1,
        1,
        2,
        3,
        3,
    ]


@pytest.mark.usefixtures("any_limits")
def test_lookup_joins_are_null_safe(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 1), (None, 2), ("", 3)])
    lookup_df = make_df(
        spark, "key string, label string", [("a", "A"), (None, "none"), ("z", "Z")]
    )
    lookup = LookupTable(lookup_df, ["key"])
    matched = [("a", 1, "A"), ("a", 1, "A"), (None, 2, "none")]

    assert_same_rows(lookup.attach(df), matched)
    assert_same_rows(lookup.attach(df, keep_unmatched=True), [*matched, ("", 3, None)])
    assert_same_rows(lookup.matching(df), [row[:2] for row in matched])
    assert_same_rows(lookup.not_matching(df), [("", 3)])


def test_lookup_row_count_is_zero_when_optimized_to_empty_relation(spark):
    keys_df = spark.range(9).toDF("key")
    for empty_df in (
        keys_df.limit(0),
        keys_df.filter("key < 0").distinct().join(keys_df, "key"),
    ):
        assert LookupTable(empty_df, ["key"]).row_count == 0
    assert LookupTable(keys_df.distinct(), ["key"]).row_count == 9


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, configure):
    configure(settings.BROADCAST_MAX_BYTES, 1_000)
    assert LookupTable(make_df(spark, "key string", [("short",)]), ["key"]).is_broadcast
    assert not LookupTable(
        make_df(spark, "key string", [("long" * 500,)]), ["key"]
    ).is_broadcast


@pytest.mark.usefixtures("tight_limits")
def test_large_lookup_splits_skewed_key_across_partitions(spark, one_hot_key):
    joined_df = LookupTable(spark.range(1000).toDF("key"), ["key"]).attach(one_hot_key)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.count() == 40_000
    assert get_max_partition_fraction(joined_df) < 0.3


def test_large_lookup_filters_most_unmatched_rows_before_shuffle(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_MAX_BYTES, 2_400)
    df = spark.range(20_000).withColumn("key", nullif("id", lit(0)).cast("int"))
    matched_df = df.filter("id % 50 = 0")
    lookup = LookupTable(matched_df.select(col("key").cast("long")), ["key"])
    shuffled_counts = []

    def spy_salted(filtered_df):
        shuffled_counts.append(filtered_df.count())
        return LookupTable._salted(lookup, filtered_df)

    monkeypatch.setattr(lookup, "_salted", spy_salted)
    assert_same_rows(lookup.matching(df), matched_df)
    assert_same_rows(lookup.attach(lookup.attach(df)), matched_df)
    assert 400 <= max(shuffled_counts) < 1_000
    assert lookup.not_matching(df).count() == 19_600


@pytest.mark.parametrize("threshold", [1000, -1])
def test_top_n_per_group_with_and_without_window_group_limit(
    spark, configure, threshold
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = make_df(spark, "zone string, n int", [("a", 3), ("a", 1), ("a", 2), (None, 9)])
    top_df = top_n_per_group(df, 2, "place", ["n"], ["zone"])
    assert_same_rows(top_df, [("a", 1, 1), ("a", 2, 2), (None, 9, 1)])


def test_latest_per_key_preserves_nulls_and_treats_null_version_as_oldest(spark):
    rows = [
        (1, None, 9, "no time"),
        (1, 5, 1, "tied"),
        (1, 5, 2, None),
        (2, None, 3, "only"),
    ]
    df = make_df(spark, "key int, time int, turn int, value string", rows)
    assert_same_rows(latest_per_key(df, ["key"], ["time", "turn"]), rows[2:])
