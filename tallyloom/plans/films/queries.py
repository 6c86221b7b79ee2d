"""Entry points that run the movie jobs and reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.films import reports, warehouse
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import read_table


def ratings_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimensions and the fact table with date columns, and return the stored facts."""
    target = FolderStore.scratch(spark, "films")
    return warehouse.build_warehouse(*_read_movies_and_ratings(spark, data_dir), target)


def rating_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with a surrogate key for each distinct user in the ratings."""
    return warehouse.build_distinct_user_dimension(
        read_table(spark, data_dir, "movie_ratings")
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies with at least 50 ratings."""
    return reports.get_top_rated_movies(*_read_movies_and_ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most ratings."""
    return reports.get_most_rated_movies(*_read_movies_and_ratings(spark, data_dir))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating per genre."""
    return reports.rank_genres_by_rating(*_read_movies_and_ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating per calendar month."""
    return reports.aggregate_ratings_by_month(
        *_read_movies_and_ratings(spark, data_dir)
    )


def user_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return reports.rank_users_by_activity(*_read_movies_and_ratings(spark, data_dir))


def _read_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(
        spark, data_dir, "movie_ratings"
    )
