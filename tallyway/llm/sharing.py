"""Broadcast models to executors that do not have this package installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object and its class with cloudpickle, as for task closures. Workers cache it."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
