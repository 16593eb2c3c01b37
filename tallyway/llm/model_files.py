"""Save and load fitted models on any file system that Spark supports.

A model is a dataclass or named tuple of arrays and plain values. Each field is stored as one Parquet row in NumPy's
NPY format. Pickle is disabled, so loading a model cannot execute code from the file.
"""

from io import BytesIO
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

Model = TypeVar("Model")

_MODEL_SCHEMA = "field string, npy binary"


def _to_npy_bytes(value: object) -> bytes:
    buffer = BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model, such as a `LanguageModel` or `Forest`, to a new directory."""
    rows = [
        (field, _to_npy_bytes(getattr(model, field)))
        for field in get_type_hints(type(model))
    ]
    spark.createDataFrame(rows, _MODEL_SCHEMA).repartition(1).write.parquet(path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model of type `model_cls` written by `save_model`."""
    field_types = get_type_hints(model_cls)
    serialized = dict(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    if serialized.keys() != field_types.keys():
        raise ValueError(f"{path} does not hold a {model_cls.__name__}")
    arrays = {
        field: np.load(BytesIO(npy), allow_pickle=False)
        for field, npy in serialized.items()
    }
    return model_cls(
        **{
            field: array if field_types[field] is np.ndarray else array.tolist()
            for field, array in arrays.items()
        }
    )
