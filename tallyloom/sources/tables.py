"""Schema definitions and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.operators.reshape import conform_to_schema
from tallyloom.sources import filesystem
from tallyloom.sources.stores import Source

SCHEMAS = {
    "shop_orders": """
        order_id bigint, user_id bigint, order_status string, order_date timestamp,
        total_amount decimal(12,2)""",
    "shop_order_items": """
        order_item_id bigint, order_id bigint, product_id bigint, quantity int,
        unit_price decimal(10,2)""",
    "shop_payments": """
        payment_id bigint, order_id bigint, payment_method string, payment_status string,
        paid_at timestamp""",
    "catalog_products": """
        product_id bigint, title string, description string, category string, price double,
        discount_percentage double, rating double, stock bigint, brand string, sku string,
        weight double, warranty_information string, shipping_information string,
        availability_status string, return_policy string, minimum_order_quantity bigint,
        dimensions struct<width: double, height: double, depth: double>,
        meta struct<created_at: string, updated_at: string, barcode: string, qr_code: string>,
        tags array<string>, images array<string>, thumbnail string,
        reviews array<struct<rating: int, comment_text: string, review_date: string,
                             reviewer_name: string, reviewer_email: string>>""",
    "movies": "movie_id bigint, title string, genres string",
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at string",
    "population_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "population_edits": """
        edit_id bigint, sent_at timestamp, edit_kind string, record_id bigint, body string""",
    "company_docs": "doc_id string, collection_name string, body string",
    "game_listings": """
        listing_id bigint, source_file string, app_id bigint, url string, app_name string,
        subtitle string, icon_url string, average_user_rating string, user_rating_count double,
        price string, in_app_purchases string, description string, developer string,
        age_rating string, languages string, size_bytes double, primary_genre string,
        genres string, original_release_date string, current_version_release_date string,
        unnamed_18 string""",
    "media_files": """
        file_id bigint, dataset string, file_path string, content_type string, label string,
        file_bytes binary""",
    "camera_frames": "frame_id bigint, camera_id bigint, captured_at timestamp, payload string",
    "frame_marks": "frame_id bigint, faces array<struct<x: int, y: int, w: int, h: int>>",
    "saved_models": "model_id bigint, model_name string, model_bytes binary",
    "model_layers": """
        layer_id bigint, model_id bigint, layer_no int, weights array<double>,
        bias array<double>""",
}


def get_table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_schema(source: Source, name: str) -> DataFrame:
    """Read an input table from any source and conform it to its declared schema."""
    return conform_to_schema(source.read(name), get_table_schema(name))


@dataclass(frozen=True)
class ParquetSource:
    """A source for the Parquet input tables in ``data_dir`` that are listed in ``names``."""

    spark: SparkSession
    data_dir: str
    names: Sequence[str] = tuple(SCHEMAS)

    def tables(self) -> list[str]:
        paths = filesystem.glob_paths(self.spark, self.data_dir, "*.parquet")
        table_names = (
            path.rpartition("/")[2].removesuffix(".parquet") for path in paths
        )
        return [name for name in table_names if name in self.names]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
