"""Class labels, splits and folder loaders for the labelled media datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.arrays import class_index
from tallyloom.media.audio import with_clip_properties
from tallyloom.media.images import with_tensors
from tallyloom.ml.sampling import SEED, random_order, stratified_split
from tallyloom.operators.changes import get_max_key
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.partitioning import repartition_for_decoding
from tallyloom.sources import media_folders
from tallyloom.sources.delimited import TextFormat
from tallyloom.sources.stores import Store
from tallyloom.sources.tables import get_table_schema
from tallyloom.workspace import materialize, run_for_each

logger = logging.getLogger(__name__)

MEDIA_FILES_TABLE = "media_files"

DIGIT_CLASSES = tuple("0123456789")
PET_CLASSES = ("cat", "dog")
SENTIMENT_CLASSES = ("Negative", "Neutral", "Positive")
MASK_CLASSES = ("with_mask", "without_mask")

SPLIT_PERCENTAGES = {
    "pets": {"train": 70, "valid": 10, "test": 20},
    "speech": {"train": 80, "test": 20},
    "masks": {"train": 85, "valid": 15},
}


def select_dataset_files(
    media: DataFrame, datasets: Sequence[str], *columns: str
) -> DataFrame:
    """Select file IDs, bytes and ``columns`` for the given datasets, repartitioned for decoding."""
    filtered = media.filter(col("dataset").isin(*datasets))
    return repartition_for_decoding(
        filtered.select("file_id", *columns, "file_bytes"), "file_id"
    )


def select_labelled_files(
    media: DataFrame, dataset: str, classes: Sequence[str], *columns: str
) -> DataFrame:
    """Select files in ``classes``, with the class name as ``actual`` and its index as ``label``."""
    files = select_dataset_files(
        media.filter(col("label").isin(*classes)), [dataset], "label", *columns
    )
    label = col("label")
    return files.withColumns({"actual": label, "label": class_index(label, classes)})


def split_datasets(
    media: DataFrame,
    percentages: Mapping[str, Mapping[str, int]] = SPLIT_PERCENTAGES,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled file a stratified ``split`` and a ``shuffle_position``."""
    labelled = media.select("file_id", "dataset", "label").dropna()
    files = labelled.filter(col("dataset").isin(*percentages))
    # Use a different seed so the shuffle position is not correlated with the split.
    order = random_order("file_id", seed + 1)
    shuffled = number_rows(files, "shuffle_position", order, by=["dataset"])

    def split_dataset(dataset: str) -> DataFrame:
        dataset_files = shuffled.filter(col("dataset") == dataset)
        return stratified_split(
            dataset_files, "file_id", ["label"], percentages[dataset], seed
        )

    split_dfs = run_for_each(media.sparkSession, split_dataset, percentages).values()
    return reduce(DataFrame.unionByName, split_dfs).select(
        *files.columns, "split", "shuffle_position"
    )


def import_pictures(
    root: str, dataset: str, classes: Sequence[str], target: Store
) -> DataFrame:
    """Append the images under ``<root>/<dataset>/<class>`` to the ``media_files`` table.

    Images are converted to PNG on import, so JPEG datasets can also be used for training.
    Unreadable files are stored with null bytes, and paths already in the table are skipped.
    Returns the full table.
    """
    target.create(MEDIA_FILES_TABLE, get_table_schema(MEDIA_FILES_TABLE))
    existing = target.read(MEDIA_FILES_TABLE)
    listing = media_folders.list_class_files(target.spark, root, dataset, classes)
    new_files = media_folders.repartition_files(
        materialize(listing.join(existing, "file_path", "left_anti"))
    )
    converted = media_folders.convert_to_png(
        media_folders.read_files(new_files, root)
    ).select(
        lit(dataset).alias("dataset"),
        "file_path",
        lit("image/png").alias("content_type"),
        col("class_name").alias("label"),
        "file_bytes",
    )
    inserts = number_rows(
        converted, "file_id", start=get_max_key(existing, "file_id") + 1
    )
    target.append(MEDIA_FILES_TABLE, inserts)
    logger.info("%s: imported %d files", dataset, inserts.count())
    return target.read(MEDIA_FILES_TABLE)


def load_image_folders(
    root: str, dataset: str, classes: Sequence[str], target: Store
) -> DataFrame:
    """Store one labelled tensor per readable image under ``<root>/<dataset>/<class>``."""
    listing = media_folders.list_class_files(target.spark, root, dataset, classes)
    files = media_folders.read_files(media_folders.repartition_files(listing), root)
    tensors = with_tensors(files).dropna(subset="tensor")
    stored = target.replace(f"{dataset}_tensors", tensors)
    loaded_count = stored.count()
    logger.info(
        "%s: loaded %d pictures, skipped %d",
        dataset,
        loaded_count,
        listing.count() - loaded_count,
    )
    return stored


def load_clip_manifest(manifest_csv: str, root: str, target: Store) -> DataFrame:
    """Store the readable clips under ``root`` that are listed in a ``Filename, Class`` manifest.

    Returns the ``status`` of every manifest row: ``ok``, ``unreadable`` or ``missing``.
    """
    csv_format = TextFormat(header=True, null_mark="\\N", line_end=None)
    manifest = csv_format.read(
        target.spark, manifest_csv, "Filename string, Class string"
    )
    listing = repartition_for_decoding(manifest.toDF("file_path", "label"), "file_path")
    files = media_folders.read_files(listing, root)
    is_readable = col("sample_rate").isNotNull()
    status = when(is_readable, "ok").when(col("file_bytes").isNull(), "missing")
    clips = with_clip_properties(files).withColumns(
        {
            "status": status.otherwise("unreadable"),
            "file_bytes": when(is_readable, col("file_bytes")),
        }
    )
    property_columns = ("sample_rate", "channels", "sample_count", "duration_s")
    return target.replace("clips", clips).select(
        "file_path", "label", "status", *property_columns
    )
