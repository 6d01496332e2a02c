"""Model persistence, so that a model trained on a labelled corpus can score other corpora in later jobs.

A model is stored as a Parquet directory with one row per field. Values are serialised in NumPy's .npy format and read
with pickle disabled, so loading a model never executes code.
"""

from __future__ import annotations

from io import BytesIO
from typing import Any, TypeVar, get_origin, get_type_hints

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyflow.errors import SchemaError
from tallyflow.llm.language import LanguageProfiles
from tallyflow.llm.quality import ByteNetwork
from tallyflow.llm.toxicity import ToxicityModel

Model = TypeVar("Model", LanguageProfiles, ByteNetwork, ToxicityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a directory on any file system that Spark can access. The directory must not already exist."""
    field_names = list(get_type_hints(type(model)))
    values = [_encoded(getattr(model, name)) for name in field_names]
    spark.createDataFrame(
        pa.table({"field": field_names, "value": values})
    ).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Raise `SchemaError` if the stored fields do not match `model_class`."""
    field_types = get_type_hints(model_class)
    stored_fields = dict(spark.read.parquet(path).select("field", "value").collect())
    if stored_fields.keys() != field_types.keys():
        raise SchemaError(
            f"{path} holds no {model_class.__name__}: its fields are {sorted(stored_fields)}"
        )
    return model_class(
        **{
            name: _decoded(stored_fields[name], get_origin(hint) or hint)
            for name, hint in field_types.items()
        }
    )


def _encoded(value: Any) -> bytes:
    buffer = BytesIO()
    np.save(buffer, np.asarray(value), allow_pickle=False)
    return buffer.getvalue()


def _decoded(data: bytes, container_type: type) -> Any:
    array = np.load(BytesIO(data), allow_pickle=False)
    if container_type in (list, tuple):
        return container_type(array.tolist())
    return pd.Index(array) if container_type is pd.Index else array
