"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.operators import partitioning
from tallyloom.plans.catalog import queries as catalog
from tallyloom.plans.company import queries as company
from tallyloom.plans.films import queries as films
from tallyloom.plans.games import queries as games
from tallyloom.plans.media import queries as media
from tallyloom.plans.population import queries as population
from tallyloom.plans.shop import queries as shop


@pytest.fixture
def plans_of(spark, tiny_dir, monkeypatch, configure, as_if_large):
    """Return a function that captures the physical plans of a query's writes, then its result."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def capture_plan_and_write(writer, path):
        capture_plan(writer._df)
        original_write(writer, path)

    def collect_plans(query):
        capture_plan(query(spark, tiny_dir))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return collect_plans


@pytest.mark.parametrize(
    "query",
    [
        shop.product_sales_ranking,
        catalog.category_box_stats,
        catalog.cumulative_reviews,
        company.company_maintenance_run,
        films.ratings_warehouse_build,
        films.user_activity_rank,
        games.game_numeric_features,
        population.population_apply_edits,
    ],
)
def test_plans_avoid_single_partitions_cartesian_joins_and_python_udfs(plans_of, query):
    for plan in plans_of(query):
        assert not re.search(
            "SinglePartition|CartesianProduct|NestedLoop|Python|InArrow", plan
        )


def test_filters_and_projections_are_pushed_down(plans_of):
    summary_plan, _ = plans_of(shop.daily_sales_summary)
    assert "PushedFilters: [In(order_status, [paid,shipped])]" in summary_plan
    assert "user_id" not in summary_plan


def test_unused_nested_review_fields_are_pruned(plans_of):
    (plan,) = plans_of(catalog.monthly_reviews)
    assert (
        "ReadSchema: struct<reviews:array<struct<rating:int,review_date:string>>>"
        in plan
    )


def test_per_product_metrics_require_no_shuffle(plans_of):
    assert "Exchange" not in plans_of(catalog.rating_comparison)[0]


def test_reused_json_documents_are_parsed_once(plans_of):
    parse_plan, report_plan = plans_of(company.company_child_counts)
    assert parse_plan.count("from_json(") == parse_plan.count("FileScan") == 1
    assert "from_json(" not in report_plan


def test_warehouse_build_writes_ratings_three_times_and_joins_once(plans_of):
    *write_plans, _ = plans_of(films.ratings_warehouse_build)
    assert sum("rated_at" in plan for plan in write_plans) == 3
    assert sum(plan.count("Join") for plan in write_plans) == 1


@pytest.mark.parametrize(
    "query", [media.mask_image_scoring, media.face_crops, media.trained_face_detection]
)
def test_stored_images_are_decoded_without_shuffling_payloads(
    plans_of, monkeypatch, query
):
    monkeypatch.setattr(partitioning, "_SCAN_BYTES_PER_CORE", 0)
    downstream_plan, _, upstream_plan = plans_of(query)[0].partition("MapInArrow")
    assert "payload" in upstream_plan and "Exchange" not in upstream_plan
    assert not re.search("payload|image#", downstream_plan)
