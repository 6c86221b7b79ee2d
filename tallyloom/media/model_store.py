"""Load models from the model store tables ``saved_models`` and ``model_layers``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, size

from tallyloom.media.models import MAX_MODEL_BYTES, LayeredImageModel, OnnxModel


def load_latest_network(saved_models: DataFrame, name: str) -> OnnxModel:
    """Load the latest version of the named ONNX model. Raises if it is missing or too large."""
    return _load_latest_model(saved_models, name)[1]


def load_latest_layered_model(
    saved_models: DataFrame, model_layers: DataFrame, name: str
) -> LayeredImageModel:
    """Load the latest version of the named backbone together with its dense head layers."""
    model_id, backbone = _load_latest_model(saved_models, name)
    layers_df = model_layers.filter(col("model_id") == model_id)
    _check_size(
        name, layers_df.agg(F.sum(8 * (size("weights") + size("bias")))).first()[0] or 0
    )
    layers = [
        (np.reshape(layer.weights, (-1, len(layer.bias))), np.array(layer.bias))
        for layer in sorted(layers_df.collect(), key=lambda layer: layer.layer_no)
    ]
    return LayeredImageModel(backbone, layers)


def _load_latest_model(saved_models: DataFrame, name: str) -> tuple[int, OnnxModel]:
    versions = saved_models.filter(col("model_name") == name)
    latest_size = max_by(octet_length("model_bytes"), "model_id")
    model_id, byte_count = versions.agg(F.max("model_id"), latest_size).first()
    if model_id is None:
        raise LookupError(f"no saved model is named {name}")
    _check_size(name, byte_count)
    content = bytes(versions.filter(col("model_id") == model_id).first().model_bytes)
    return model_id, OnnxModel(
        saved_models.sparkSession.sparkContext.broadcast(content)
    )


def _check_size(name: str, byte_count: int) -> None:
    if byte_count > MAX_MODEL_BYTES:
        raise ValueError(f"{name} is larger than {MAX_MODEL_BYTES} bytes")
