"""Reports on ratings that have a matching row in the movies table.

Where possible, ratings are pre-aggregated by movie before the join to avoid skew: even a movie
with a third of all ratings contributes only one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, split, try_divide

from tallyloom.functions.numbers import round_half_up
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import number_rows, rank_descending, top_k
from tallyloom.plans.films.warehouse import with_rating_dates


def get_top_rated_movies(
    movies: DataFrame, ratings: DataFrame, min_ratings: int = 50, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies with at least ``min_ratings`` ratings, by rounded average."""
    eligible = _aggregate_ratings_by_movie(movies, ratings).filter(
        col("num_ratings") >= min_ratings
    )
    avg_rating = _rounded_mean(col("rating_sum"), col("rated_count"))
    movie_stats = eligible.select("movie_id", "title", "num_ratings", avg_rating)
    return top_k(movie_stats, [desc("avg_rating"), "movie_id"], k)


def get_most_rated_movies(
    movies: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies by rating count."""
    counts = _aggregate_ratings_by_movie(movies, ratings).select(
        "movie_id", "title", "num_ratings"
    )
    return top_k(counts, [desc("num_ratings"), "movie_id"], k)


def rank_genres_by_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank genres by average rating. A rating counts once for each genre its movie lists."""
    genre_stats = (
        _aggregate_ratings_by_movie(movies, ratings)
        .withColumn("genre", explode(split("genres", r"\|")))
        .groupBy("genre")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            _rounded_mean(F.sum("rating_sum"), F.sum("rated_count")),
        )
    )
    ranked = number_rows(genre_stats, "position", [desc("avg_rating"), "genre"])
    return ranked.withColumn("position", col("position").cast("int"))


def aggregate_ratings_by_month(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count and average ratings per month; missing or invalid timestamps form one null group."""
    dated = with_rating_dates(ratings).select(
        "movie_id", "rating", "rating_year", "rating_month"
    )
    return (
        _filter_to_known_movies(movies, dated)
        .groupBy("rating_year", "rating_month")
        .agg(
            F.count("*").alias("num_ratings"),
            _rounded_mean(F.sum("rating"), F.count("rating")),
        )
    )


def rank_users_by_activity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank all users by rating count; tied users share a rank."""
    matched_ratings = _filter_to_known_movies(
        movies, ratings.select("movie_id", "user_id")
    )
    counts = matched_ratings.groupBy("user_id").agg(F.count("*").alias("num_ratings"))
    return rank_descending(counts, "num_ratings", "user_rank")


def _aggregate_ratings_by_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("num_ratings"),
        F.count("rating").alias("rated_count"),
        F.sum("rating").alias("rating_sum"),
    )
    return totals.join(movies, "movie_id")


def _filter_to_known_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    return lookup_join(ratings, movies.select("movie_id"), "movie_id", "left_semi")


def _rounded_mean(total: Column, count: Column) -> Column:
    return round_half_up(try_divide(total, count)).alias("avg_rating")
