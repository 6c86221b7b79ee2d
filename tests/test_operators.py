"""Tests for ordering, quantile, join and grid operators against single-task Spark and NumPy."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyloom.operators import ordering
from tallyloom.operators.distributions import histograms
from tallyloom.operators.joins import join_group_stats, lookup_join
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.reshape import flatten_structs
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Skewed data: half the rows share a hot key, some have a null key, and most values are tied."""
    group_key = when(col("id") % 2 == 0, -1).when(col("id") % 7 > 0, col("id") % 11)
    value = when(col("id") % 13 > 0, pmod(xxhash64("id"), lit(40)))
    return spark.range(0, 3000, 1, 12).select(
        "id", group_key.alias("g"), value.alias("v")
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_match_window_function(skewed, by):
    order_by = [desc("v"), "id"]
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)) + 9, count("*").over(window)
    )
    numbered_df = ordering.number_rows(skewed, "n", order_by, by, start=10, size="of")
    assert_same_rows(collect_rows(numbered_df), collect_rows(expected_df))


def test_duplicates_get_unique_row_numbers_without_sorting(skewed):
    numbered_df = ordering.number_rows(
        skewed.filter("id < 100 OR id > 2000").select("g"), "n"
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 1100))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    running_total = coalesce(F.sum("v").over(window.orderBy("id")), lit(0))
    expected_df = skewed.select("*", running_total, F.sum("v").over(window))
    assert_same_rows(
        collect_rows(ordering.running_totals(skewed, {"sum": "v"}, ["id"], by)),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_descending_running_totals_match_window_function(skewed, by):
    edge_values = lit([float("nan"), float("inf"), float("-inf"), 0.0])
    score = coalesce(get(edge_values, col("id").cast("int")), (col("id") - 500.5) ** 3)
    scored_df = skewed.withColumn("score", score)
    window = Window.partitionBy(*by)
    running_total = coalesce(F.sum("v").over(window.orderBy(desc("score"))), lit(0))
    expected_df = scored_df.select("id", running_total, F.sum("v").over(window))
    totals_df = ordering.running_totals_descending(scored_df, {"sum": "v"}, "score", by)
    assert_same_rows(
        collect_rows(totals_df.select("id", "sum", "sum_total")),
        collect_rows(expected_df),
    )


def test_descending_running_totals_use_one_hash_partitioned_shuffle(skewed):
    totals_df = ordering.running_totals_descending(skewed, {"sum": "v"}, "id")
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 1


def test_running_totals_prune_unneeded_ranges(skewed):
    def contains_row_2000(before, after, total):
        return (before < 2000) & (after >= 2000) & (total == 3000)

    ones_df = skewed.withColumn("one", lit(1))
    rows = ordering.running_totals(
        ones_df, {"n": "one"}, ["id"], needed=contains_row_2000
    ).collect()
    assert 1999 in [row.id for row in rows] and len(rows) < 1000
    assert all(row.n == row.id + 1 for row in rows)


def test_compact_keys_removes_gaps_in_stored_provisional_keys(skewed, store):
    df_with_empty_partitions = skewed.filter("id < 100 OR id > 2000")
    stored_df = store.replace(
        "rows", ordering.with_provisional_keys(df_with_empty_partitions, "key")
    )
    compacted_df = ordering.compact_keys(stored_df, "key")
    assert compacted_df.columns == stored_df.columns
    assert [row.key for row in compacted_df.orderBy("id").collect()] == list(
        range(1, 1100)
    )


def test_ranks_leave_gaps_after_ties(skewed):
    expected_df = skewed.select("*", rank().over(Window.orderBy(desc("v"))))
    assert_same_rows(
        collect_rows(ordering.rank_descending(skewed, "v", "rank")),
        collect_rows(expected_df),
    )


def test_first_n_per_group_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("g").orderBy("id"))
    )
    actual_df = ordering.first_n_per_group(skewed, ["g"], "id", 3)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.filter("n <= 3"))
    )


def test_top_k_keeps_every_tie(spark):
    df = spark.createDataFrame([(5,), (4,), (4,), (4,), (3,), (None,)], "v int")
    assert sorted(row.v for row in ordering.top_k_with_ties(df, "v", 2).collect()) == [
        4,
        4,
        4,
        5,
    ]
    assert ordering.top_k_with_ties(df, "v", 9).count() == 5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (3, "a"), (3, "b"), (None, "never")], "g int, t string"
    )
    salted_df = lookup_join(skewed, lookup_df, "g", how, hot_key_rows=200)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup_df, "g", how))
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, skewed):
    joined_df = lookup_join(
        skewed.select("g"), spark.range(-1, 11).toDF("g"), "g", hot_key_rows=200
    )
    counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("g") == -1).alias("hot")
    )
    assert max(partition.hot for partition in counts_df.collect()) <= 1500 / 3


def test_join_group_stats_is_null_safe(skewed):
    joined_df = join_group_stats(skewed, skewed.groupBy("g").count(), ["g"])
    expected_df = skewed.select("*", count("*").over(Window.partitionBy("g")))
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(-9, 9)),
        max_size=40,
    )
)
def test_quantiles_match_numpy(spark, pairs):
    quantiles = {f"q{n}": Fraction(n, 12) for n in (0, 3, 4, 6, 8, 12)}
    actual_df = exact_quantiles(
        spark.createDataFrame(pairs, "g string, v int"), "v", quantiles, ["g"]
    )
    groups = {
        g: [v for key, v in pairs if key == g and v is not None] for g, _ in pairs
    }
    probabilities = [float(q) for q in quantiles.values()]
    expected = [
        (g, *np.quantile(values, probabilities).tolist())
        for g, values in groups.items()
        if values
    ]
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize(
    "values", [[n / 10 for n in range(31)], [0.7 * n for n in range(61)], [4.0] * 3]
)
def test_histogram_matches_numpy_at_bin_edges(spark, values):
    df = spark.createDataFrame(
        [("m", value) for value in values], "measure string, value double"
    )
    bins = histograms(df, {"m": 30}).orderBy("bin_no").collect()
    assert [row.value_count for row in bins] == np.histogram(values, 30)[0].tolist()


def test_structs_flatten_at_any_depth(spark):
    nested_df = spark.createDataFrame(
        [((1, (2,)),), (None,)], "a struct<b: int, c: struct<d: int>>"
    )
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["a_b", "a_c_d"]
    assert collect_rows(flat_df) == [(1, 2), (None, None)]
