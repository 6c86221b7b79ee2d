"""Entry points that run the catalog jobs and reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.catalog import exploration, ingest, inventory, overview, reviews
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import read_table


def catalog_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened product and review tables and return the product table."""
    target = FolderStore.scratch(spark, "catalog")
    return ingest.normalize_catalog(_read_catalog(spark, data_dir), target)["products"]


def catalog_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review, with its product ID."""
    return ingest.flatten_reviews(_read_catalog(spark, data_dir))


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory, product and review KPIs as a single row."""
    return overview.compute_kpis(_read_catalog(spark, data_dir))


def catalog_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what to restock, reprice or promote, and underperforming products and categories."""
    return overview.build_insights(_read_catalog(spark, data_dir)).report


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price, discount, stock, weight and volume metrics per category."""
    return inventory.summarize_categories(_read_catalog(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by product count and by stock, with product shares within the top eight."""
    return inventory.rank_categories_by_size(_read_catalog(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by product count."""
    return inventory.get_top_brands_by_product_count(_read_catalog(spark, data_dir))


def product_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-stock, overstocked, overpriced, discounted but low-rated, or unreviewed products."""
    return inventory.alerts(_read_catalog(spark, data_dir))


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products with fewer than 20 units in stock, lowest stock first."""
    return inventory.rank_low_stock_products(_read_catalog(spark, data_dir))


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price, discount and stock level."""
    return inventory.with_stock_level(_read_catalog(spark, data_dir))


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, stock, mean rating and share for the four price segments."""
    return inventory.summarize_price_segments(_read_catalog(spark, data_dir))


def category_segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean listed rating by category and price segment."""
    return inventory.pivot_ratings_by_category_and_segment(
        _read_catalog(spark, data_dir)
    )


def discount_segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean listed rating by discount band and price segment."""
    return inventory.pivot_ratings_by_discount_and_segment(
        _read_catalog(spark, data_dir)
    )


def stock_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock for every combination of category and availability status."""
    return inventory.aggregate_stock_by_availability(_read_catalog(spark, data_dir))


def revenue_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by stock value, with full and discounted values."""
    return inventory.get_top_categories_by_stock_value(_read_catalog(spark, data_dir))


def price_rating_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by price tercile and rating tercile."""
    return inventory.count_products_by_tercile(_read_catalog(spark, data_dir))


def reviews_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its parsed timestamp, sentiment and product attributes."""
    return reviews.denormalize_reviews(_read_catalog(spark, data_dir))


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by review count and the top ten by rated review count."""
    return reviews.get_most_reviewed_products(_read_catalog(spark, data_dir))


def most_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product titles by negative review count."""
    return reviews.get_top_products_by_negative_reviews(_read_catalog(spark, data_dir))


def review_sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per rating, split into negative and non-negative comments."""
    return reviews.count_sentiment_by_rating(_read_catalog(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviewers by rated review count, with their mean rating."""
    return reviews.get_top_reviewers(_read_catalog(spark, data_dir))


def rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reviewed product's listed rating with its mean review rating."""
    return reviews.compare_listed_and_review_ratings(
        _read_catalog(spark, data_dir)
    ).drop("title")


def rating_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by listed rating minus mean review rating, including ties."""
    return reviews.get_most_overrated_products(_read_catalog(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean review rating and by review volume."""
    return reviews.rank_categories_by_reviews(_read_catalog(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by review rating, with and without a minimum of five reviews."""
    return reviews.get_top_rated_brands(_read_catalog(spark, data_dir))


def policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean review rating and reviewed product count per return policy and per warranty."""
    return reviews.aggregate_ratings_by_attribute(_read_catalog(spark, data_dir))


def policy_warranty_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean review rating per return policy for each of the top five warranties."""
    return reviews.build_policy_warranty_matrix(_read_catalog(spark, data_dir))


def monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean rating per month."""
    return reviews.aggregate_reviews_by_month(_read_catalog(spark, data_dir))


def review_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by weekday and hour."""
    return reviews.count_reviews_by_weekday_and_hour(_read_catalog(spark, data_dir))


def cumulative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated review with the cumulative review count."""
    return reviews.compute_cumulative_review_counts(_read_catalog(spark, data_dir))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, data types and null counts of the flattened product and review tables."""
    return exploration.profile_tables(_read_catalog(spark, data_dir))


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric measure."""
    return exploration.summarize_measures(_read_catalog(spark, data_dir))


def product_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine numeric product measures."""
    return exploration.compute_measure_correlations(_read_catalog(spark, data_dir))


def price_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of listed rating on price and add each product's fitted rating."""
    return exploration.fit_price_rating_trend(_read_catalog(spark, data_dir))


def catalog_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of price, discount and review rating."""
    return exploration.compute_measure_histograms(_read_catalog(spark, data_dir))


def category_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price in every category and discount in the six largest."""
    return exploration.compute_category_box_stats(_read_catalog(spark, data_dir))


def catalog_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel densities of review ratings and of price in the eight largest categories."""
    return exploration.compute_density_curves(_read_catalog(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and tercile boundaries per category and overall."""
    return exploration.estimate_price_quantiles(_read_catalog(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_products")
