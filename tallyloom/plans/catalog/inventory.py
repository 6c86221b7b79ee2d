"""Reports on prices, discounts and stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.bands import Bands
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.grids import complete_grid
from tallyloom.operators.ordering import number_rows, top_k
from tallyloom.operators.quantiles import (
    MEDIAN,
    UPPER_QUARTILE,
    column_quantiles,
    exact_quantiles,
    quantile_bands,
)
from tallyloom.plans.catalog.reviews import review_count

# Business-defined bands: lower bounds are exclusive and upper bounds are inclusive.
PRICE_SEGMENTS = Bands((0, 20, 50, 100), ("Budget", "Mid-range", "Premium", "Luxury"))
STOCK_LEVELS = Bands((0, 20, 50, 100), ("Critical", "Low", "Medium", "High"))
DISCOUNT_BANDS = Bands(
    (0, 5, 10, 15, 20), ("0-5%", "5-10%", "10-15%", "15-20%", "20%+")
)
TERCILES = ("Low", "Medium", "High")

# Product alert thresholds.
LOW_STOCK_THRESHOLD = 20
RESTOCK_THRESHOLD = 10
HIGH_DISCOUNT_THRESHOLD = 15
LOW_RATING_THRESHOLD = 3


def summarize_categories(products_df: DataFrame) -> DataFrame:
    """Aggregate price, discount, stock, weight and volume metrics per category."""
    dimensions = col("dimensions")
    metrics_df = products_df.groupBy("category").agg(
        avg("price").alias("price_mean"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        avg("discount_percentage").alias("discount_mean"),
        sum_or_zero("stock").alias("stock_sum"),
        avg("weight").alias("weight_mean"),
        avg(dimensions["width"] * dimensions["height"] * dimensions["depth"]).alias(
            "volume_mean"
        ),
    )
    medians_df = exact_quantiles(
        products_df, "price", {"price_median": MEDIAN}, ["category"]
    )
    key_col, mean_col, *other_cols = metrics_df.columns
    return metrics_df.join(medians_df, "category", "left").select(
        key_col, mean_col, "price_median", *other_cols
    )


def rank_categories_by_size(products_df: DataFrame, k: int = 8) -> DataFrame:
    """Rank categories by product count and by stock, with product shares within the top ``k``."""
    totals_df = products_df.groupBy("category").agg(
        count("*").alias("product_count"), sum_or_zero("stock").alias("total_stock")
    )
    rankings = {"count_position": "product_count", "stock_position": "total_stock"}
    for rank_col, metric_col in rankings.items():
        ranked_df = number_rows(totals_df, rank_col, [desc(metric_col), "category"])
        totals_df = ranked_df.withColumn(rank_col, col(rank_col).cast("int"))
    is_top_k = col("count_position") <= k
    share_pct = (
        col("product_count")
        * 100
        / totals_df.filter(is_top_k).agg(F.sum("product_count")).scalar()
    )
    return totals_df.withColumn(f"top{k}_share_pct", when(is_top_k, share_pct))


def get_top_brands_by_product_count(products_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by product count."""
    by_brand = products_df.dropna(subset="brand").groupBy("brand")
    counts_df = by_brand.agg(count("*").alias("product_count"))
    return top_k(counts_df, [desc("product_count"), "brand"], k)


def build_alert_conditions(products_df: DataFrame) -> dict[str, Column]:
    """Build the condition for each product alert.

    ``overpriced`` and ``overstocked`` use the catalog's exact upper quartiles as thresholds.
    """
    quartiles = column_quantiles(products_df, ["price", "stock"], [UPPER_QUARTILE])
    (price_q75,), (stock_q75,) = quartiles["price"], quartiles["stock"]
    stock = col("stock")
    is_low_rated = col("rating") < LOW_RATING_THRESHOLD
    return {
        "low_stock": stock < LOW_STOCK_THRESHOLD,
        "restock": stock < RESTOCK_THRESHOLD,
        "discounted_poor": (col("discount_percentage") > HIGH_DISCOUNT_THRESHOLD)
        & is_low_rated,
        "overpriced": (col("price") > price_q75) & is_low_rated,
        "overstocked": stock > stock_q75,
        "unreviewed": review_count() == 0,
    }


def alerts(products_df: DataFrame) -> DataFrame:
    """Return one row per product and triggered alert."""
    alert_exprs = [
        when(condition, name)
        for name, condition in build_alert_conditions(products_df).items()
    ]
    output_cols = (
        "product_id",
        "title",
        "category",
        "price",
        "discount_percentage",
        "rating",
        "stock",
    )
    alert = explode(array(*alert_exprs)).alias("alert")
    return products_df.select(alert, *output_cols).dropna(subset="alert")


def rank_low_stock_products(
    products_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Rank all products with stock below ``threshold``, lowest stock first."""
    output_cols = ("product_id", "title", "stock", "category", "price")
    low_stock_df = products_df.filter(col("stock") < threshold).select(*output_cols)
    return number_rows(low_stock_df, "position", ["stock", "product_id"]).select(
        "position", *output_cols
    )


def with_stock_level(products_df: DataFrame) -> DataFrame:
    """Return each product's price, discount and stock level."""
    return products_df.select(
        "product_id",
        "price",
        "discount_percentage",
        "stock",
        STOCK_LEVELS.label(col("stock")).alias("stock_level"),
        STOCK_LEVELS.order(col("stock")).alias("level_order"),
    )


def summarize_price_segments(products_df: DataFrame) -> DataFrame:
    """Compute product count, stock, mean rating and share per price segment, including empty ones."""
    segment_order = PRICE_SEGMENTS.order(col("price"))

    def build_segment_metrics(order: int, label: str) -> Column:
        in_segment = segment_order == order
        return struct(
            lit(label).alias("price_segment"),
            lit(order).alias("segment_order"),
            count_if(in_segment).alias("product_count"),
            sum_or_zero(when(in_segment, col("stock"))).alias("total_stock"),
            avg(when(in_segment, col("rating"))).alias("avg_rating"),
            try_divide(count_if(in_segment) * 100, count(segment_order)).alias(
                "share_pct"
            ),
        )

    segments = [
        build_segment_metrics(order, label)
        for order, label in enumerate(PRICE_SEGMENTS.labels, 1)
    ]
    return products_df.agg(array(*segments).alias("segments")).select(
        inline("segments")
    )


def pivot_ratings_by_category_and_segment(products_df: DataFrame) -> DataFrame:
    """Pivot mean listed rating into category rows and segment columns, filling nulls with 0."""
    return products_df.groupBy("category").agg(*_avg_rating_per_segment()).fillna(0.0)


def pivot_ratings_by_discount_and_segment(products_df: DataFrame) -> DataFrame:
    """Pivot mean listed rating into discount band rows and segment columns."""
    band_order = DISCOUNT_BANDS.order(col("discount_percentage")).alias("band_order")
    ratings_df = products_df.groupBy(band_order).agg(*_avg_rating_per_segment())
    bands_df = DISCOUNT_BANDS.table(
        products_df.sparkSession, "discount_band", "band_order"
    )
    return bands_df.join(ratings_df, "band_order", "left").select(
        "discount_band", *ratings_df.columns
    )


def aggregate_stock_by_availability(products_df: DataFrame) -> DataFrame:
    """Sum stock for every combination of category and availability status."""
    group_cols = ("category", "availability_status")
    totals_df = products_df.groupBy(*group_cols).agg(
        F.sum("stock").alias("total_stock")
    )
    return complete_grid(totals_df, *group_cols)


def get_top_categories_by_stock_value(products_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by stock value, with full and discounted values in thousands."""
    full_value = col("price") * col("stock")
    discounted_value = full_value * (1 - col("discount_percentage") / 100)
    stock_value_df = products_df.groupBy("category").agg(
        (sum_or_zero(full_value) / 1000).alias("full_thousands"),
        (sum_or_zero(discounted_value) / 1000).alias("discounted_thousands"),
    )
    return top_k(stock_value_df, [desc("full_thousands"), "category"], k)


def count_products_by_tercile(products_df: DataFrame) -> DataFrame:
    """Count products for all nine combinations of price tercile and rating tercile."""
    bands = quantile_bands(products_df, ["price", "rating"], TERCILES)
    tercile_cols = [
        bands[name].label(col(name)).alias(f"{name}_tercile") for name in bands
    ]
    counts_df = products_df.groupBy(*tercile_cols).agg(
        count("*").alias("product_count")
    )
    grid_df = bands["price"].table(products_df.sparkSession, "price_tercile", "order")
    grid_df = grid_df.select(
        "price_tercile", explode(lit(list(TERCILES))).alias("rating_tercile")
    )
    return grid_df.join(counts_df, grid_df.columns, "left").fillna(0)


def _avg_rating_per_segment() -> list[Column]:
    segment_order = PRICE_SEGMENTS.order(col("price"))
    return [
        avg(when(segment_order == order, col("rating"))).alias(
            label.lower().replace("-", "_")
        )
        for order, label in enumerate(PRICE_SEGMENTS.labels, 1)
    ]
