"""Read, clean and ingest the training and test files of game listings."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.numbers import to_number
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.reshape import drop_matching_columns
from tallyloom.sources.delimited import CSV_WITH_HEADER, TextFormat
from tallyloom.sources.stores import Store, replace_tables
from tallyloom.sources.tables import get_table_schema
from tallyloom.workspace import materialize

logger = logging.getLogger(__name__)

SOURCE_FILES = ("train", "test")

# Maps the app store export's CSV headers to internal column names.
CSV_HEADER_TO_COLUMN = {
    "URL": "url",
    "ID": "app_id",
    "Name": "app_name",
    "Subtitle": "subtitle",
    "Icon URL": "icon_url",
    "Average User Rating": "average_user_rating",
    "User Rating Count": "user_rating_count",
    "Price": "price",
    "In-app Purchases": "in_app_purchases",
    "Description": "description",
    "Developer": "developer",
    "Age Rating": "age_rating",
    "Languages": "languages",
    "Size": "size_bytes",
    "Primary Genre": "primary_genre",
    "Genres": "genres",
    "Original Release Date": "original_release_date",
    "Current Version Release Date": "current_version_release_date",
}

# Matches the default names pandas and Spark give to columns without a header.
_UNNAMED_COLUMN_PATTERN = r"[Uu]nnamed|_c\d+$"


def read_listing_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    text_format: TextFormat = CSV_WITH_HEADER,
) -> DataFrame:
    """Read and union the ``train`` and ``test`` CSV files. Quoted fields may span lines.

    Generates a ``listing_id`` column if the files have none.
    """
    schema = get_table_schema("game_listings")

    def read_source_file(name: str) -> DataFrame:
        df = text_format.read_by_header(
            spark, paths[name], schema, CSV_HEADER_TO_COLUMN
        )
        return df.withColumn("source_file", lit(name))

    train_df, test_df = map(read_source_file, SOURCE_FILES)
    df = train_df.unionByName(test_df, allowMissingColumns=True)
    return (
        materialize(df) if "listing_id" in df.columns else number_rows(df, "listing_id")
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Test rows, and training rows with a numeric rating as ``target``, without stray columns."""
    source = col("source_file")
    target = when(source == "train", to_number(col("average_user_rating")))
    labelled = drop_matching_columns(listings, _UNNAMED_COLUMN_PATTERN).withColumn(
        "target", target
    )
    return labelled.where((source == "test") | col("target").isNotNull())


def ingest_listings(listings: DataFrame, target: Store) -> DataFrame:
    """Write the cleaned listings to the ``train`` and ``test`` tables, and return their union."""
    cleaned = clean_listings(listings)
    tables = {name: cleaned.where(col("source_file") == name) for name in SOURCE_FILES}
    stored = DataFrame.unionByName(*replace_tables(target, tables).values())
    input_count = listings.count()
    logger.info(
        "read %d listings, dropped %d without a rating",
        input_count,
        input_count - stored.count(),
    )
    return stored
