"""Movie warehouse: two dimensions and a fact table with dates, all with gapless surrogate keys."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, year
from pyspark.sql.types import StructType

from tallyloom.functions.dates import parse_event_date
from tallyloom.operators.changes import get_max_key
from tallyloom.operators.constraints import Unique
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import (
    compact_keys,
    number_rows,
    with_provisional_keys,
)
from tallyloom.sources.delimited import TextFormat
from tallyloom.sources.stores import FolderStore, Store
from tallyloom.sources.tables import SCHEMAS
from tallyloom.workspace import materialize, run_for_each

logger = logging.getLogger(__name__)

DIM_MOVIE = "dim_movie"
DIM_USER = "dim_user"
FACT_RATINGS = "fact_ratings"

_SURROGATE_KEYS = {
    DIM_MOVIE: "movie_key",
    DIM_USER: "user_key",
    FACT_RATINGS: "rating_key",
}
_RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
_DIM_MOVIE_SCHEMA = (
    "movie_id bigint, movie_key bigint, title string, genres string, load_no int"
)


class MovieLoadResult(NamedTuple):
    """Counts of movies inserted and movies skipped because they were already in the dimension."""

    added: int
    refused: int


def read_exports(
    spark: SparkSession,
    movies_csv: str,
    ratings_csv: str,
    multiline_ratings: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read the movies and ratings CSV exports with their declared schemas.

    Ratings are read as one record per line by default, which lets Spark split a large file.
    Set ``multiline_ratings`` if quoted fields may contain line breaks.
    """
    movies_format = TextFormat(header=True, line_end=None)
    ratings_format = TextFormat(header=True, line_end=None, multiline=multiline_ratings)
    return (
        movies_format.read(spark, movies_csv, SCHEMAS["movies"]),
        ratings_format.read(spark, ratings_csv, SCHEMAS["movie_ratings"]),
    )


def build_warehouse(
    movies: DataFrame, ratings: DataFrame, target: FolderStore
) -> DataFrame:
    """Rebuild both dimensions and the fact table, and return the stored facts.

    The user dimension has one row per rating, including ratings of unknown movies, which are
    excluded from the fact table. Existing tables are replaced only after all three new ones
    have been staged and validated.
    """
    _validate_unique_movie_ids(movies)
    keyed_ratings = with_provisional_keys(ratings.select(*_RATING_COLUMNS), "user_key")
    dimension_builders = {
        DIM_MOVIE: lambda: _assign_movie_keys(movies, first_key=1, load_no=1),
        DIM_USER: lambda: compact_keys(keyed_ratings, "user_key"),
    }
    with ExitStack() as stack:

        def stage_dimension(table: str) -> DataFrame:
            return stack.enter_context(target.draft(table, dimension_builders[table]()))

        staged = run_for_each(target.spark, stage_dimension, dimension_builders)
        base_facts = materialize(
            build_rating_facts(staged[DIM_USER], staged[DIM_MOVIE])
        )
        # Make the keys gapless in the same rewrite that adds the date columns.
        facts = with_rating_dates(compact_keys(base_facts, "rating_key"))
        fact_staging = target.draft(FACT_RATINGS, facts, partition_by=["rating_year"])
        staged[FACT_RATINGS] = stack.enter_context(fact_staging)
        run_for_each(
            target.spark, lambda table: _verify_keys(table, staged[table]), staged
        )
    return staged[FACT_RATINGS]


def build_rating_facts(dim_user: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Build one fact per rating of a known movie, with dimension keys and a provisional key."""
    joined = lookup_join(dim_user, dim_movie.drop("load_no"), "movie_id", "inner")
    key_cols = ("rating_key", "user_key", "movie_key")
    facts = with_provisional_keys(joined, "rating_key")
    return facts.select(*key_cols, *_RATING_COLUMNS, "title", "genres")


def build_distinct_user_dimension(ratings: DataFrame) -> DataFrame:
    """Build a user dimension with one row per user rather than per rating, keyed in ID order."""
    return number_rows(ratings.select("user_id").distinct(), "user_key", ["user_id"])


def with_rating_dates(ratings: DataFrame) -> DataFrame:
    """Add the UTC date, month and year of ``rated_at``, or nulls if the timestamp is invalid."""
    dated = ratings.withColumn("rating_date", parse_event_date(col("rated_at")))
    return dated.withColumns(
        {"rating_month": month("rating_date"), "rating_year": year("rating_date")}
    )


def append_new_movies(
    movies: DataFrame, target: Store, load_no: int
) -> MovieLoadResult:
    """Append new movies from an export to the dimension. Existing rows and keys are unchanged."""
    _validate_unique_movie_ids(movies)
    target.create(DIM_MOVIE, StructType.fromDDL(_DIM_MOVIE_SCHEMA))
    existing = target.read(DIM_MOVIE)
    new_movies = movies.join(existing, "movie_id", "left_anti")
    inserts = _assign_movie_keys(
        new_movies, get_max_key(existing, "movie_key") + 1, load_no
    )
    target.append(DIM_MOVIE, inserts)
    inserted_count = inserts.count()
    result = MovieLoadResult(inserted_count, movies.count() - inserted_count)
    logger.info("load %d: added %d films, refused %d", load_no, *result)
    return result


def _assign_movie_keys(movies: DataFrame, first_key: int, load_no: int) -> DataFrame:
    keyed_movies = number_rows(movies, "movie_key", start=first_key)
    return keyed_movies.select(
        "movie_id", "movie_key", "title", "genres", lit(load_no).alias("load_no")
    )


def _validate_unique_movie_ids(movies: DataFrame) -> None:
    duplicate = Unique("movie_id").repeated_values(movies).first()
    if duplicate is not None:
        raise ValueError(
            f"the export lists movie_id {duplicate.movie_id} more than once"
        )


def _verify_keys(table: str, df: DataFrame) -> None:
    key = col(_SURROGATE_KEYS[table])
    key_sum_expr = F.sum(key.cast("decimal(20,0)"))
    row_count, max_key, key_sum = df.agg(count("*"), F.max(key), key_sum_expr).first()
    if (max_key or 0, key_sum or 0) != (row_count, row_count * (row_count + 1) // 2):
        raise RuntimeError(
            f"the keys of {table} are not 1 to {row_count}; did its input change?"
        )
    logger.info("%s: %d rows", table, row_count)
