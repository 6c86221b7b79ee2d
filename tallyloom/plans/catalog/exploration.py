"""Exploratory statistics for the catalog's charts."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators import distributions, statistics
from tallyloom.operators.joins import keep_top_groups
from tallyloom.operators.quantiles import approximate_quantiles
from tallyloom.operators.reshape import unpivot_measures
from tallyloom.plans.catalog.ingest import flatten_products, flatten_reviews
from tallyloom.plans.catalog.reviews import explode_reviews

PRODUCT_MEASURES = (
    "price",
    "discount_percentage",
    "rating",
    "stock",
    "weight",
    "minimum_order_quantity",
    "dimensions_width",
    "dimensions_height",
    "dimensions_depth",
)
HISTOGRAM_BINS = {"price": 30, "discount_percentage": 20, "review_rating": 5}
PRICE_QUANTILES = {
    "q25": Fraction(1, 4),
    "t33": Fraction(1, 3),
    "q50": Fraction(1, 2),
    "t67": Fraction(2, 3),
    "q75": Fraction(3, 4),
}


def profile_tables(catalog_df: DataFrame) -> DataFrame:
    """Profile row counts, data types and null counts of the flattened product and review tables."""
    tables = {
        "products": flatten_products(catalog_df),
        "reviews": flatten_reviews(catalog_df),
    }
    profiles = [
        statistics.profile_columns(df)
        .drop("position")
        .select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def summarize_measures(catalog_df: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per numeric measure."""
    values_df = unpivot_measures(flatten_products(catalog_df), PRODUCT_MEASURES)
    measures = [*PRODUCT_MEASURES, "review_rating"]
    return statistics.describe_measures(
        values_df.unionByName(_unpivot_review_ratings(catalog_df)), measures
    )


def compute_measure_correlations(catalog_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric product measures."""
    return statistics.compute_correlation_matrix(
        flatten_products(catalog_df), PRODUCT_MEASURES
    )


def fit_price_rating_trend(catalog_df: DataFrame) -> DataFrame:
    """Fit a linear regression of listed rating on price and add each product's fitted rating."""
    points_df = catalog_df.select("product_id", "price", "rating")
    return statistics.with_linear_trend(
        points_df, "price", "rating", "fitted_rating"
    ).drop("rating")


def compute_measure_histograms(catalog_df: DataFrame) -> DataFrame:
    """Compute histograms of price, discount and review rating."""
    values_df = unpivot_measures(catalog_df, ["price", "discount_percentage"])
    return distributions.histograms(
        values_df.unionByName(_unpivot_review_ratings(catalog_df)), HISTOGRAM_BINS
    )


def compute_category_box_stats(
    catalog_df: DataFrame, num_discount_categories: int = 6
) -> DataFrame:
    """Compute box plot statistics for price in every category and discount in the largest ones."""
    top_categories_df = keep_top_groups(catalog_df, "category", num_discount_categories)
    prices_df = unpivot_measures(catalog_df, ["price"], ["category"])
    discounts_df = unpivot_measures(
        top_categories_df, ["discount_percentage"], ["category"]
    )
    return distributions.box_stats(
        prices_df.unionByName(discounts_df), ["measure", "category"]
    )


def compute_density_curves(
    catalog_df: DataFrame, num_price_categories: int = 8
) -> DataFrame:
    """Estimate kernel densities of all review ratings and of price in each of the largest categories."""
    group_cols = ["measure", "category"]
    ratings_df = _unpivot_review_ratings(catalog_df).withColumn("category", lit(""))
    top_categories_df = keep_top_groups(catalog_df, "category", num_price_categories)
    prices_df = unpivot_measures(top_categories_df, ["price"], ["category"])
    return distributions.kernel_density(
        ratings_df, group_cols, 1000, range_margin=0.5
    ).unionByName(
        distributions.kernel_density(prices_df, group_cols, 100, bandwidth_margin=2.0)
    )


def estimate_price_quantiles(catalog_df: DataFrame) -> DataFrame:
    """Estimate price quartiles and tercile boundaries per category and overall in a single pass."""
    quantiles_df = approximate_quantiles(
        catalog_df, "price", PRICE_QUANTILES, "category"
    )
    product_count = col("value_count").alias("product_count")
    return quantiles_df.select("category", "quantile_name", product_count, "price")


def _unpivot_review_ratings(catalog_df: DataFrame) -> DataFrame:
    ratings_df = explode_reviews(catalog_df, ["rating"]).withColumnRenamed(
        "rating", "review_rating"
    )
    return unpivot_measures(ratings_df, ["review_rating"])
