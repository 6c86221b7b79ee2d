"""Reader for JSON APIs that use ``skip``/``limit`` pagination."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from urllib.request import urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    from_json,
    inline,
    least,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallyloom.workspace import materialize

PageFetcher = Callable[[int, int], str]


def make_page_fetcher(uri_template: str, timeout_seconds: float = 60.0) -> PageFetcher:
    """Build a page fetcher for an HTTP or file URI with ``{skip}`` and ``{limit}`` placeholders.

    Errors propagate so that Spark retries the task and fails the job once retries are exhausted.
    """

    def fetch_page(skip: int, limit: int) -> str:
        uri = uri_template.replace("{skip}", str(skip)).replace("{limit}", str(limit))
        if uri.startswith(("http://", "https://")):
            stream = urlopen(uri, timeout=timeout_seconds)
        else:
            fs, path = FileSystem.from_uri(uri)
            stream = fs.open_input_stream(path)
        with stream:
            return stream.read().decode()

    return fetch_page


def read_pages(
    spark: SparkSession,
    fetch_page: PageFetcher,
    record_schema: StructType,
    records_field: str,
    page_size: int = 30,
    connections: int | None = None,
) -> DataFrame:
    """Read all records from the API, adding each record's page offset as ``page_skip``.

    Reads ``total`` from the first page, then fetches all pages in ``connections`` executor tasks.
    A missing, malformed or incomplete page fails the job. The result is materialized, so later
    queries do not call the API again.
    """
    total_records = int(json.loads(fetch_page(0, page_size))["total"])

    def download_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for skip in batch["id"].to_pylist():
                yield pa.record_batch(
                    {"page_skip": [skip], "body": [fetch_page(skip, page_size)]}
                )

    offsets_df = spark.range(
        0,
        total_records,
        page_size,
        connections or spark.sparkContext.defaultParallelism,
    )
    page_schema = StructType().add(records_field, ArrayType(record_schema))
    pages_df = offsets_df.mapInArrow(
        download_pages, "page_skip bigint, body string"
    ).select(
        "page_skip",
        from_json("body", page_schema, {"mode": "FAILFAST"})[records_field].alias(
            "records"
        ),
    )
    expected_count = least(lit(page_size), total_records - col("page_skip"))
    error_message = format_string(
        "the page at skip %d should hold %d records", "page_skip", expected_count
    )
    validated_records = when(array_size("records") == expected_count, col("records"))
    records = inline(validated_records.otherwise(raise_error(error_message)))
    return materialize(pages_df.select("page_skip", records))
