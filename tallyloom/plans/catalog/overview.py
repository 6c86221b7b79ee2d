"""Management reports: KPIs and actionable insights."""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
)

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.ordering import number_rows, top_k
from tallyloom.plans.catalog import reviews
from tallyloom.plans.catalog.inventory import RESTOCK_THRESHOLD, build_alert_conditions
from tallyloom.workspace import run_steps

logger = logging.getLogger(__name__)


class Insights(NamedTuple):
    """The insights report and the number of products matching each rule."""

    report: DataFrame
    rule_counts: dict[str, int]


def compute_kpis(products_df: DataFrame) -> DataFrame:
    """Compute inventory, product and review KPIs as a single row."""
    total_reviews = sum_or_zero("review_count")
    category_counts_df = products_df.groupBy("category").count()
    top_category_df = category_counts_df.orderBy(desc("count"), "category").limit(1)
    top_category = top_category_df.select(struct("category", "count")).scalar()
    # Each scalar subquery scans one narrow column. Computing these in the main aggregation would
    # multiply the rows it processes.
    subquery_metrics = {
        "category_count": category_counts_df.agg(count("category")).scalar(),
        "brand_count": products_df.agg(count_distinct("brand")).scalar(),
        "top_category": top_category["category"],
        "top_category_count": coalesce(top_category["count"], lit(0)),
    }
    product_metrics = {
        "inventory_value": sum_or_zero(col("price") * col("stock")),
        "avg_discount": avg("discount_percentage"),
        "avg_price": avg("price"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "avg_listed_rating": avg("rating"),
        "restock_count": count_if(col("stock") < RESTOCK_THRESHOLD),
        "total_products": count("*"),
        "with_reviews": count_if(col("review_count") > 0),
        "without_reviews": count_if(col("review_count") == 0),
    }
    review_metrics = {
        "total_reviews": total_reviews,
        "reviews_per_product": avg("review_count"),
        "avg_review_rating": reviews.mean_review_rating(),
        "negative_pct": try_divide(F.sum("negative_count") * 100, total_reviews),
        "avg_rating_gap": avg(F.abs(reviews.rating_difference())),
    }
    agg_exprs = [
        metric.alias(name)
        for name, metric in (product_metrics | review_metrics).items()
    ]
    totals_df = reviews.with_review_sums(products_df).agg(*agg_exprs)
    return totals_df.withColumns(subquery_metrics).select(
        *product_metrics, *subquery_metrics, *review_metrics
    )


def build_insights(products_df: DataFrame, k: int = 5) -> Insights:
    """Report what to restock, reprice or promote, and underperforming products and categories."""
    overrated_df = reviews.get_most_overrated_products(products_df, k)
    steps = {
        "alerts": lambda: build_alert_conditions(products_df),
        "gaps": lambda: number_rows(
            overrated_df, "position", [desc("rating_difference"), "product_id"]
        ),
        "categories": lambda: reviews.rank_categories_by_reviews(products_df),
    }
    alert_conditions, ranked_overrated_df, categories_df = run_steps(
        products_df.sparkSession, steps
    ).values()
    rules = {
        "restock": alert_conditions["restock"],
        "overpriced": alert_conditions["overpriced"],
        "overstock": alert_conditions["overstocked"],
        "discrepancy": F.abs(reviews.rating_difference())
        > reviews.RATING_DISCREPANCY_THRESHOLD,
    }

    def get_top_matches(rule: str, *order_by: Column) -> DataFrame:
        return top_k(products_df.filter(rules[rule]), [*order_by, "product_id"], k)

    sections = [
        _build_report_section(
            "restock", get_top_matches("restock", asc("stock")), "title", "stock"
        ),
        _build_report_section(
            "overpriced", get_top_matches("overpriced"), "title", "price"
        ),
        _build_report_section(
            "overstock", get_top_matches("overstock", desc("stock")), "title", "stock"
        ),
        _build_report_section(
            "discrepancy", ranked_overrated_df, "title", "rating_difference"
        ),
        _build_report_section(
            "negative",
            reviews.get_top_products_by_negative_reviews(products_df, k),
            "title",
            "negative_count",
        ),
        _build_report_section("category", categories_df, "category", "avg_rating"),
    ]
    count_exprs = [count_if(condition).alias(rule) for rule, condition in rules.items()]
    rule_counts = (
        reviews.with_review_sums(products_df).agg(*count_exprs).first().asDict()
    )
    logger.info("products per rule: %s", rule_counts)
    return Insights(reduce(DataFrame.unionByName, sections), rule_counts)


def _build_report_section(
    name: str, df: DataFrame, subject_col: str, metric_col: str
) -> DataFrame:
    return df.select(
        lit(name).alias("section"),
        col("position").cast("int"),
        col(subject_col).alias("subject"),
        col(metric_col).cast("double").alias("figure"),
    )
