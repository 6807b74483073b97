"""Broadcast this package's objects without requiring it to be installed on the workers."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def broadcast_factory(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that tasks call to obtain its result.

    Each worker calls ``factory`` once and caches the result across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "made" not in broadcast.value:
            broadcast.value["made"] = pickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create
