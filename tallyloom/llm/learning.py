"""Shared text classifier utilities: a holdout split and training on a bounded labeled sample."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    mode,
    octet_length,
    xxhash64,
)

from tallyloom.llm.columns import null_to_empty
from tallyloom.sources.filesystem import open_in_task
from tallyloom.workspace import materialize

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of labeled texts and total text bytes in a training sample.

    Training runs in a single task and needs about eight times ``text_bytes`` of memory.
    """

    texts: int = 20_000
    text_bytes: int = 48 << 20


class StoredModel(Generic[Model]):
    """A model in shared storage. Tasks load it directly, so the driver never has to hold it."""

    def __init__(self, files: list[str]) -> None:
        self.files = files
        self._model = None

    def __getstate__(self) -> dict:
        return {"files": self.files, "_model": None}

    @property
    def value(self) -> Model:
        """The deserialized model, loaded lazily on first access."""
        if self._model is None:
            for filesystem, path in map(open_in_task, self.files):
                with pq.ParquetFile(path, filesystem=filesystem) as file:
                    for serialized in file.read()["model"]:
                        self._model = pickle.loads(serialized.as_buffer())
        return self._model


def is_held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, or null if its id is null.

    Labels from this fold must not be used for training.
    """
    return crc32(col(doc_id).cast("string").cast("binary")) % folds == 0


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[str], Column],
    fit: Callable[[pa.Array, np.ndarray], Model],
    limit: SampleLimit,
) -> Model:
    """Call ``fit`` on ``featurize("text")`` and the labels of a hash-based sample of texts.

    Duplicate texts count once and take their most frequent label, or the lowest on a tie. Null
    labels and null ids are ignored. The sample does not depend on either table's partitioning.
    """
    (model_row,) = _fit_serialized_model(
        docs, labels, label_col, featurize, fit, limit
    ).collect()
    return pickle.loads(model_row.model)


def fit_and_store(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[str], Column],
    fit: Callable[[pa.Array, np.ndarray], Model],
    limit: SampleLimit,
) -> StoredModel[Model]:
    """Train like ``fit_on_sample`` and store the result, for large models only executors need."""
    return StoredModel(
        materialize(
            _fit_serialized_model(docs, labels, label_col, featurize, fit, limit)
        ).inputFiles()
    )


def _fit_serialized_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[str], Column],
    fit: Callable[[pa.Array, np.ndarray], Model],
    limit: SampleLimit,
) -> DataFrame:
    """Return a single-row DataFrame containing the trained and pickled ``model``."""
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn("lot", xxhash64("text"))
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    candidates = (
        texts.select("doc_id", "lot", octet_length("text").alias("bytes"))
        .filter(col("bytes") <= limit.text_bytes)
        .distinct()
        .join(valid_labels, "doc_id")
        .groupBy("lot", "bytes")
        .agg(mode("label", deterministic=True).alias("label"))
        .orderBy("lot")
        .limit(limit.texts)
        .toArrow()
    )
    sample_keys = candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy()) <= limit.text_bytes
    )
    sample = (
        texts.join(broadcast(docs.sparkSession.createDataFrame(sample_keys)), "lot")
        .dropDuplicates(["lot"])
        .select("lot", "label", featurize("text").alias("description"))
    )

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        table = table.sort_by("lot")
        model = fit(table["description"].combine_chunks(), table["label"].to_numpy())
        return pa.table({"model": [cloudpickle.dumps(model)]})

    if not len(sample_keys):
        empty_sample = sample.toArrow()
        single_row = docs.sparkSession.range(0, 1, 1, 1)
        return single_row.groupBy("id").applyInArrow(
            lambda _: fit_and_serialize(empty_sample), "model binary"
        )
    return sample.groupBy(lit(True)).applyInArrow(fit_and_serialize, "model binary")
