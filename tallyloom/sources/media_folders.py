"""Load media files into DataFrames with ``file_path`` and ``file_bytes`` columns.

Executors list and open the files directly, because Spark's readers skip empty files and names that
start with ``_`` or ``.`` (which some cameras produce), and fail on names containing a colon.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallyloom.media.batches import map_batches
from tallyloom.media.decoding import encode_png, is_truncated_png, png_size
from tallyloom.sources.filesystem import as_uri, exists, literal_path, open_in_task
from tallyloom.workspace import materialize, new_scratch_path

_FILES_PER_PARTITION = 2000


def list_class_files(
    spark: SparkSession, root: str, dataset: str, classes: Sequence[str]
) -> DataFrame:
    """Recursively list ``<root>/<dataset>/<class>``, with ``file_path`` relative to ``root``.

    ``class_name`` is the class directory's name, and ``class_index`` is its index in ``classes``.
    """
    root_uri = as_uri(spark, root)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_dir = open_in_task(root_uri)
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            class_dir = f"{root_dir}/{dataset}/{classes[index]}"
            entries = fs.get_file_info(
                FileSelector(class_dir, allow_not_found=True, recursive=True)
            )
            paths = [
                entry.path.removeprefix(f"{root_dir}/")
                for entry in entries
                if entry.is_file
            ]
            columns = {
                "file_path": pa.array(paths, pa.string()),
                "class_name": pa.repeat(classes[index], len(paths)),
                "class_index": np.full(len(paths), index, np.int32),
            }
            yield from pa.table(columns).to_batches(_FILES_PER_PARTITION)

    class_indices_df = spark.range(len(classes), numPartitions=max(1, len(classes)))
    output_schema = "file_path string, class_name string, class_index int"
    return materialize(class_indices_df.mapInArrow(list_files, output_schema))


def repartition_files(paths_df: DataFrame) -> DataFrame:
    """Repartition a file listing before reading, scaling the partition count to the file count."""
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(parallelism, paths_df.count() // _FILES_PER_PARTITION), "file_path"
    )


def read_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Read each ``file_path`` under ``root`` into ``file_bytes``, or null if the file is missing.

    Paths containing a ``..`` segment are treated as missing to prevent path traversal.
    """
    root_uri = as_uri(paths_df.sparkSession, root)

    def read_batch(paths: list[str | None]) -> list[tuple[bytes] | None]:
        fs, root_dir = open_in_task(root_uri)

        def read_file(path: str | None) -> tuple[bytes] | None:
            if not path or ".." in path.split("/"):
                return None
            if not fs.get_file_info(f"{root_dir}/{path}").is_file:
                return None
            with fs.open_input_stream(f"{root_dir}/{path}", compression=None) as stream:
                return (stream.read(),)

        return [read_file(path) for path in paths]

    return map_batches(
        paths_df, ["file_path"], read_batch, "file_bytes binary", keep_inputs=True
    )


def convert_to_png(files_df: DataFrame) -> DataFrame:
    """Convert ``file_bytes`` to a standard PNG, or null if the image is invalid or truncated.

    Spark's image source decodes JPEG, BMP, GIF and less common PNG variants. It only reads files,
    so these images are staged in the shared scratch directory, named by content hash.
    """
    spark = files_df.sparkSession
    staging_path = new_scratch_path(spark, "pictures")
    staging_uri = as_uri(spark, staging_path)

    def stage_if_needed(
        content: bytes | None,
    ) -> tuple[bytes | None, str | None] | None:
        if png_size(content):
            return content, None
        if not content or is_truncated_png(content):
            return None
        fs, staging_dir = open_in_task(staging_uri)
        content_hash = hashlib.sha256(content).hexdigest()
        fs.create_dir(staging_dir)
        with fs.open_output_stream(f"{staging_dir}/{content_hash}") as stream:
            stream.write(content)
        return None, content_hash

    def encode_image(image: dict) -> tuple[bytes] | None:
        if image["height"] <= 0:
            return None
        pixels = np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], image["width"], -1
        )
        # Spark's image source returns BGR(A) channels; reorder them to RGB(A).
        return (encode_png(np.dstack([pixels[..., 2::-1], pixels[..., 3:]])),)

    output_schema = "file_bytes binary, handed_over string"
    checked_df = map_batches(
        files_df,
        ["file_bytes"],
        lambda batch: list(map(stage_if_needed, batch)),
        output_schema,
    )
    checked_df = materialize(checked_df)
    passthrough_df = checked_df.filter(col("handed_over").isNull()).drop("handed_over")
    if not exists(spark, staging_path):
        return passthrough_df
    images_df = spark.read.format("image").load(literal_path(staging_path))
    keyed_df = images_df.withColumn(
        "handed_over", substring_index("image.origin", "/", -1)
    )
    png_df = map_batches(
        keyed_df,
        ["image"],
        lambda batch: list(map(encode_image, batch)),
        "file_bytes binary",
    )
    converted_df = (
        checked_df.dropna(subset="handed_over")
        .drop("file_bytes")
        .join(png_df, "handed_over")
    )
    return passthrough_df.unionByName(converted_df.drop("handed_over"))
