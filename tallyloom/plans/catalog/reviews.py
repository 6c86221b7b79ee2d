"""Product review reports.

Reviews are nested in each product row, so no report needs to join reviews to products. Per-product
metrics are computed from the array without a shuffle, and only the required review fields are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    lit,
    trunc,
    try_divide,
    weekday,
    when,
)

from tallyloom.functions.dates import WEEKDAYS, parse_instant, utc_date, utc_hour
from tallyloom.functions.numbers import round_half_even, stddev_from_sums
from tallyloom.functions.text import contains_any_substring
from tallyloom.operators.grids import complete_grid, grid_cells
from tallyloom.operators.ordering import number_rows, top_k, top_k_with_ties
from tallyloom.operators.reshape import explode_struct_array, with_column_evaluated_once
from tallyloom.workspace import materialize

# A comment is negative if it contains one of these, even inside another word.
NEGATIVE_WORDS = (
    "not",
    "bad",
    "poor",
    "terrible",
    "awful",
    "worst",
    "disappointing",
    "waste",
    "useless",
)
# A listed rating that differs from the mean review rating by more than this is a discrepancy.
RATING_DISCREPANCY_THRESHOLD = 1.0


def is_negative(comment: Column) -> Column:
    """Return whether a comment contains a negative word, or false if it is null."""
    return contains_any_substring(comment, NEGATIVE_WORDS)


def review_count() -> Column:
    """Count a product's reviews, including those without a rating."""
    return coalesce(array_size("reviews.rating"), lit(0)).cast("bigint")


def with_review_sums(products: DataFrame) -> DataFrame:
    """Add the per-product counts and sums needed for review means and standard deviations."""
    ratings = array_compact("reviews.rating")

    def size_or_zero(values: Column) -> Column:
        return coalesce(array_size(values), lit(0)).cast("bigint")

    zero = lit(0).cast("bigint")
    return products.withColumns(
        {
            "review_count": review_count(),
            "rated_count": size_or_zero(ratings),
            "rating_sum": aggregate(ratings, zero, lambda acc, x: acc + x),
            "rating_squares": aggregate(
                ratings, zero, lambda acc, x: acc + (zero + x) * x
            ),
            "comment_count": size_or_zero(array_compact("reviews.comment_text")),
            "negative_count": size_or_zero(
                F.filter("reviews.comment_text", is_negative)
            ),
        }
    )


def mean_review_rating() -> Column:
    """Aggregate the ``with_review_sums`` columns into the group's mean review rating."""
    return try_divide(F.sum("rating_sum"), F.sum("rated_count"))


def explode_reviews(
    products: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per review with ``review_no``, ``fields`` and the ``keep`` product columns."""
    return explode_struct_array(products, "reviews", fields, keep, "review_no")


def denormalize_reviews(products: DataFrame) -> DataFrame:
    """Return each review with its parsed timestamp, sentiment flag and product attributes."""
    product_cols = ["title", "category", "brand", "price", "listed_rating"]
    review_fields = [
        "rating",
        "comment_text",
        "review_date",
        "reviewer_name",
        "reviewer_email",
    ]
    renamed = products.withColumnRenamed("rating", "listed_rating")
    return explode_reviews(
        renamed, review_fields, ["product_id", *product_cols]
    ).select(
        "product_id",
        "review_no",
        col("rating").alias("review_rating"),
        "comment_text",
        "reviewer_name",
        "reviewer_email",
        parse_instant(col("review_date")).alias("reviewed_at"),
        is_negative(col("comment_text")).alias("is_negative"),
        *product_cols,
    )


def get_most_reviewed_products(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by review count and the top ``k`` by rated review count."""
    rated_count, total, sum_squares = map(
        col, ("rated_count", "rating_sum", "rating_squares")
    )
    metrics = _get_reviewed_products(products).select(
        "product_id",
        "title",
        "review_count",
        "rated_count",
        "comment_count",
        round_half_even(try_divide(total, rated_count)).alias("avg_rating"),
        round_half_even(stddev_from_sums(rated_count, total, sum_squares)).alias(
            "std_rating"
        ),
    )
    rankings = [
        top_k(metrics, [desc(count_col), "product_id"], k).select(
            lit(label).alias("ranked_by"), "*"
        )
        for label, count_col in (
            ("reviews", "review_count"),
            ("ratings", "rated_count"),
        )
    ]
    return reduce(DataFrame.unionByName, rankings)


def count_sentiment_by_rating(products: DataFrame) -> DataFrame:
    """Count reviews per rating, split into negative and other comments."""
    is_negative_comment = is_negative(col("comment_text"))
    counts = (
        explode_reviews(products, ["rating", "comment_text"])
        .groupBy("rating")
        .agg(
            count("*").alias("review_count"),
            count_if(is_negative_comment).alias("negative_count"),
        )
    )
    return counts.withColumn("other_count", col("review_count") - col("negative_count"))


def get_top_products_by_negative_reviews(products: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` titles by negative review count, combining products sharing a title."""
    comments = explode_reviews(products, ["comment_text"], ["title"])
    negative_comments = comments.filter(is_negative(col("comment_text")))
    counts = negative_comments.groupBy("title").agg(count("*").alias("negative_count"))
    return top_k(counts, [desc("negative_count"), "title"], k)


def get_top_reviewers(
    products: DataFrame, min_reviews: int = 3, k: int = 10
) -> DataFrame:
    """Return the top ``k`` reviewer names by rated review count, with their mean rating."""
    reviewer_metrics = (
        explode_reviews(products, ["reviewer_name", "rating"])
        .dropna()
        .groupBy("reviewer_name")
        .agg(
            count("*").alias("review_count"),
            round_half_even(avg("rating")).alias("avg_rating"),
        )
        .filter(col("review_count") >= min_reviews)
    )
    return top_k(reviewer_metrics, [desc("review_count"), "reviewer_name"], k)


def rating_difference() -> Column:
    """Return listed rating minus mean review rating, rounded. Requires ``with_review_sums``."""
    return round_half_even(col("rating") - try_divide("rating_sum", "rated_count"))


def compare_listed_and_review_ratings(products: DataFrame) -> DataFrame:
    """Compare each reviewed product's listed rating with its mean review rating."""
    return _get_reviewed_products(products).select(
        "product_id",
        "title",
        col("rating").alias("listed_rating"),
        try_divide("rating_sum", "rated_count").alias("avg_review_rating"),
        rating_difference().alias("rating_difference"),
        "price",
    )


def find_rating_discrepancies(
    products: DataFrame, threshold: float = RATING_DISCREPANCY_THRESHOLD
) -> DataFrame:
    """Return products whose listed and mean review ratings differ by more than ``threshold``."""
    return (
        compare_listed_and_review_ratings(products)
        .drop("price")
        .filter(F.abs("rating_difference") > threshold)
    )


def get_most_overrated_products(products: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` discrepancies by listed minus mean review rating, including ties."""
    return top_k_with_ties(find_rating_discrepancies(products), "rating_difference", k)


def rank_categories_by_reviews(products: DataFrame) -> DataFrame:
    """Rank reviewed categories by mean rating and by volume, labelling the best and worst rated."""
    metrics = (
        _get_reviewed_products(products)
        .groupBy("category")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rated_count").alias("rated_count"),
            round_half_even(mean_review_rating()).alias("avg_rating"),
            _review_weighted_avg_price().alias("avg_price"),
        )
    )
    ranked = number_rows(
        metrics, "position", [desc("avg_rating"), "category"], size="last"
    )
    ranked = number_rows(ranked, "volume_position", [desc("rated_count"), "category"])
    position = col("position")
    return ranked.select(
        *metrics.columns,
        position.cast("int"),
        col("volume_position").cast("int"),
        when(position == 1, "best")
        .when(position == col("last"), "worst")
        .alias("verdict"),
    )


def get_top_rated_brands(
    products: DataFrame, min_review_counts: Sequence[int] = (1, 5), k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated brands per minimum rated review count, with the overall mean."""
    sum_cols = ("rated_count", "rating_sum", "rating_squares")
    brands = materialize(
        _get_reviewed_products(products)
        .groupBy("brand")
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            _review_weighted_avg_price().alias("avg_price"),
        )
    )
    metrics = brands.dropna(subset="brand").select(
        "brand",
        "rated_count",
        round_half_even(try_divide("rating_sum", "rated_count")).alias("avg_rating"),
        round_half_even(stddev_from_sums(*map(col, sum_cols))).alias("std_rating"),
        "avg_price",
    )

    def rank_brands(min_reviews: int) -> DataFrame:
        eligible = metrics.filter(col("rated_count") >= min_reviews)
        top_brands = top_k(eligible, [desc("avg_rating"), "brand"], k)
        return top_brands.select(lit(min_reviews).alias("min_reviews"), "*")

    rankings = reduce(DataFrame.unionByName, map(rank_brands, min_review_counts))
    return rankings.withColumn("overall_avg", brands.agg(mean_review_rating()).scalar())


def aggregate_ratings_by_attribute(
    products: DataFrame,
    attributes: Sequence[str] = ("return_policy", "warranty_information"),
) -> DataFrame:
    """Compute mean review rating and reviewed product count per attribute value in one scan."""
    return (
        _get_reviewed_products(products)
        .unpivot(
            ["rating_sum", "rated_count"],
            list(attributes),
            "attribute",
            "attribute_value",
        )
        .dropna(subset="attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(
            mean_review_rating().alias("avg_rating"), count("*").alias("product_count")
        )
    )


def build_policy_warranty_matrix(products: DataFrame, k: int = 5) -> DataFrame:
    """Compute the mean review rating per return policy for the ``k`` top-rated warranties.

    Missing combinations are filled with 0 and included in the warranty's mean, which favours
    warranties offered with more return policies.
    """
    policy_col = "return_policy"
    warranty_col = "warranty_information"
    ratings = materialize(
        _get_reviewed_products(products.dropna(subset=[policy_col, warranty_col]))
        .groupBy(policy_col, warranty_col)
        .agg(coalesce(mean_review_rating(), lit(0.0)).alias("avg_rating"))
    )
    policies = ratings.select(policy_col).distinct()
    mean_rating = F.sum("avg_rating") / policies.count()
    warranty_means = ratings.groupBy(warranty_col).agg(
        mean_rating.alias("warranty_mean")
    )
    # Round so that floating-point error from summation order does not break ties.
    top_warranties = top_k(
        warranty_means,
        [F.round("warranty_mean", 12).desc(), warranty_col],
        k,
        "warranty_position",
    )
    grid = (
        grid_cells(policies, top_warranties)
        .join(ratings, [policy_col, warranty_col], "left")
        .fillna(0.0)
    )
    return grid.select(
        policy_col, warranty_col, "avg_rating", "warranty_mean", "warranty_position"
    )


def aggregate_reviews_by_month(products: DataFrame) -> DataFrame:
    """Compute the review count and mean rating per UTC month."""
    month = trunc(utc_date(col("reviewed_at")), "month").alias("review_month")
    agg_exprs = count("*").alias("review_count"), avg("rating").alias("avg_rating")
    return _get_dated_reviews(products, ["rating"]).groupBy(month).agg(*agg_exprs)


def count_reviews_by_weekday_and_hour(products: DataFrame) -> DataFrame:
    """Count reviews by UTC weekday and hour."""
    day = (weekday(utc_date(col("reviewed_at"))) + 1).alias("day_order")
    hour = utc_hour(col("reviewed_at")).alias("review_hour")
    counts = (
        _get_dated_reviews(products)
        .groupBy(day, hour)
        .agg(count("*").alias("review_count"))
    )
    day_name = element_at(lit(list(WEEKDAYS)), col("day_order")).alias("day_name")
    grid = complete_grid(counts, "day_order", "review_hour")
    return grid.select("day_order", "review_hour", day_name, "review_count")


def compute_cumulative_review_counts(products: DataFrame) -> DataFrame:
    """Return the cumulative review count at each review with a valid timestamp."""
    reviews = _get_dated_reviews(products, keep=["product_id"])
    return number_rows(
        reviews, "cumulative_reviews", ["reviewed_at", "product_id", "review_no"]
    )


def _get_reviewed_products(products: DataFrame) -> DataFrame:
    return with_review_sums(products.filter(review_count() > 0))


def _review_weighted_avg_price() -> Column:
    return F.sum(col("price") * col("review_count")) / F.sum("review_count")


def _get_dated_reviews(
    products: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    reviews = explode_reviews(products, ["review_date", *fields], keep)
    parsed = with_column_evaluated_once(
        reviews, "reviewed_at", parse_instant(col("review_date"))
    )
    return parsed.drop("review_date").dropna(subset="reviewed_at")
