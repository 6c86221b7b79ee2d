"""Ingest data from the product API into flat product and review tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit, to_json
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructField, StructType

from tallyloom.operators.reshape import explode_struct_array, flatten_structs
from tallyloom.sources.delimited import CSV_WITH_HEADER
from tallyloom.sources.paged_json import PageFetcher, read_pages
from tallyloom.sources.stores import Store, replace_tables
from tallyloom.sources.tables import get_table_schema
from tallyloom.sources.versions import VersionedFolder

REQUIRED_FIELDS = ("product_id", "title", "description", "category", "price")
REVIEW_FIELDS = (
    "rating",
    "comment_text",
    "review_date",
    "reviewer_name",
    "reviewer_email",
)
# Fields whose names in a camelCase API differ by more than the casing convention.
_SOURCE_FIELD_NAMES = {
    "product_id": "id",
    "comment_text": "comment",
    "review_date": "date",
}


def camel_case_name(field: str) -> str:
    """Map a schema field to its camelCase API name, e.g. ``discountPercentage``."""
    first, *rest = _SOURCE_FIELD_NAMES.get(field, field).split("_")
    return first + "".join(map(str.capitalize, rest))


def fetch_catalog(
    spark: SparkSession,
    fetch_page: PageFetcher,
    export_dir: str,
    page_size: int = 30,
    to_source_name: Callable[[str], str] = str,
) -> DataFrame:
    """Read all pages from the product API and export them as CSV with nested fields as JSON.

    ``to_source_name`` maps each schema field to its name in the API, if the two differ.
    """
    schema = get_table_schema("catalog_products")
    raw_df = read_pages(
        spark,
        fetch_page,
        _rename_nested_fields(schema, to_source_name),
        "products",
        page_size,
    )
    columns = [
        col(to_source_name(f.name)).cast(f.dataType).alias(f.name) for f in schema
    ]
    products_df = raw_df.select("page_skip", *columns)
    nested_cols = [
        field.name
        for field in products_df.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    export_df = products_df.drop("page_skip").withColumns(
        {name: to_json(name) for name in nested_cols}
    )
    CSV_WITH_HEADER.publish(export_df, VersionedFolder(spark, export_dir))
    return products_df


def flatten_products(catalog_df: DataFrame) -> DataFrame:
    """Return one row per product, with structs flattened and arrays as comma-separated strings."""
    joined_arrays = {name: concat_ws(", ", name) for name in ("tags", "images")}
    return flatten_structs(catalog_df.drop("reviews")).withColumns(joined_arrays)


def flatten_reviews(catalog_df: DataFrame) -> DataFrame:
    """Return one row per review, with its product ID."""
    return explode_struct_array(
        catalog_df, "reviews", REVIEW_FIELDS, ["product_id"]
    ).drop("position")


def normalize_catalog(catalog_df: DataFrame, target: Store) -> dict[str, DataFrame]:
    """Write the ``products`` and ``reviews`` tables and return them.

    Raises ``ValueError`` before writing if any product is missing a required field.
    """

    def count_missing(field: str) -> Column:
        return count_if(col(field).isNull()) if field in catalog_df.columns else lit(1)

    missing_counts = catalog_df.agg(*map(count_missing, REQUIRED_FIELDS)).first()
    missing_fields = [
        field for field, count in zip(REQUIRED_FIELDS, missing_counts) if count
    ]
    if missing_fields:
        raise ValueError(f"some products lack {', '.join(missing_fields)}")
    tables = {
        "products": flatten_products(catalog_df),
        "reviews": flatten_reviews(catalog_df),
    }
    return replace_tables(target, tables)


def _rename_nested_fields(
    data_type: DataType, rename: Callable[[str], str]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_nested_fields(data_type.elementType, rename))
    if isinstance(data_type, StructType):
        fields = [
            StructField(rename(f.name), _rename_nested_fields(f.dataType, rename))
            for f in data_type
        ]
        return StructType(fields)
    return data_type
