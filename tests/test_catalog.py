"""Tests for catalog ingestion and for catalog results with no SQL equivalent."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import nullifzero

from tallyloom.plans.catalog import exploration, ingest, overview, queries, sql
from tallyloom.sources.delimited import CSV_WITH_HEADER
from tallyloom.sources.paged_json import make_page_fetcher
from tallyloom.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_rows,
)


@pytest.fixture
def catalog(spark, odd_dir):
    return read_table(spark, odd_dir, "catalog_products")


def test_fetch_catalog_matches_api_records_and_exports_csv(
    spark, catalog, store, tmp_path
):
    records = [json.loads(record) for record in catalog.toJSON().collect()]
    for offset in range(0, len(records), 5):
        page = {
            "products": records[offset : offset + 5],
            "total": len(records),
            "skip": offset,
            "limit": 5,
        }
        (tmp_path / f"{offset}.json").write_text(json.dumps(page))
    export_dir = store.folder("export")
    fetched_df = ingest.fetch_catalog(
        spark, make_page_fetcher(f"{tmp_path}/{{skip}}.json"), export_dir.path, 5
    )
    assert_same_rows(collect_rows(fetched_df.drop("page_skip")), collect_rows(catalog))
    exported_df = spark.read.options(**CSV_WITH_HEADER.options).csv(
        export_dir.current()
    )
    assert (exported_df.columns, exported_df.count()) == (catalog.columns, len(records))


def test_fetch_catalog_maps_camel_case_fields_to_schema_names(spark, tmp_path):
    product = {
        "id": 7,
        "meta": {"qrCode": "q"},
        "reviews": [{"comment": "c", "reviewerName": "n"}],
    }
    (tmp_path / "0.json").write_text(json.dumps({"products": [product], "total": 1}))
    fetch_page = make_page_fetcher(f"{tmp_path}/{{skip}}.json")
    row = ingest.fetch_catalog(
        spark, fetch_page, f"{tmp_path}/csv", 30, ingest.camel_case_name
    ).first()
    assert (row.product_id, row.meta.qr_code) == (7, "q")
    assert (row.reviews[0].comment_text, row.reviews[0].reviewer_name) == ("c", "n")


def test_normalize_catalog_writes_reviews_table(catalog, store, odd_dir):
    ingest.normalize_catalog(catalog, store)
    assert_matches_sql(store.read("reviews"), odd_dir, sql.FLAT_REVIEWS_SQL)


def test_normalize_catalog_rejects_missing_required_fields(catalog, store):
    invalid_df = catalog.drop("title").withColumn("price", nullifzero("price"))
    with pytest.raises(ValueError, match="title, price"):
        ingest.normalize_catalog(invalid_df, store)
    assert store.tables() == []


def test_insights_count_all_matching_products_per_rule(spark, small_dir):
    alert_counts = Counter(
        row[0] for row in fetch_rows(small_dir, sql.PRODUCT_ALERTS_SQL)
    )
    rating_gaps = [row[3] for row in fetch_rows(small_dir, sql.RATING_COMPARISON_SQL)]
    assert overview.build_insights(
        read_table(spark, small_dir, "catalog_products")
    ).rule_counts == {
        "restock": alert_counts["restock"],
        "overpriced": alert_counts["overpriced"],
        "overstock": alert_counts["overstocked"],
        "discrepancy": sum(abs(gap or 0) > 1 for gap in rating_gaps),
    }


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approximate_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sorted_prices_sql = """
        SELECT category, list(price ORDER BY price) FROM catalog_products GROUP BY ROLLUP (1)"""
    prices_by_category = dict(fetch_rows(data_dir, sorted_prices_sql))
    quantile_rows = collect_rows(queries.approx_price_quantiles(spark, data_dir))
    assert len(quantile_rows) == 5 * len(prices_by_category)
    for category, quantile_name, count, price in quantile_rows:
        prices = prices_by_category[category]
        q = exploration.PRICE_QUANTILES[quantile_name]
        assert count == len(prices) and price in prices
        assert bisect_left(prices, price) <= (q + 0.001) * count + 1
        assert bisect_right(prices, price) >= (q - 0.001) * count - 1
