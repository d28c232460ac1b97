"""Multi-megabyte lookup constants for Spark expressions."""

import hashlib
import json
import threading
from weakref import WeakKeyDictionary

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, from_json

from tallyfit.sources.tables import create_small_dataframe

_registry_lock = threading.Lock()
_registered_constants: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def large_constant(
    spark: SparkSession, value: list, json_type: str, data_type: str | None = None
) -> Column:
    """Return ``value`` as a session-scoped constant, parsed as JSON of ``json_type`` and cast to ``data_type``.

    Spark prints a regular literal in full in every query plan description and retains those descriptions. A session
    variable enters the plan as a single packed literal instead. Each distinct value is registered once per session.
    """
    payload = json.dumps(value, separators=(",", ":"))
    data_type = data_type or json_type
    name = (
        "system.session.tallyfit_"
        + hashlib.sha256(f"{json_type} {data_type} {payload}".encode()).hexdigest()[:32]
    )
    with _registry_lock:
        if name not in _registered_constants.setdefault(spark, set()):
            json_df = create_small_dataframe(spark, [(payload,)], "spelt string")
            parsed = json_df.select(from_json("spelt", json_type).alias("value"))
            spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {data_type}")
            spark.sql(
                f"SET VARIABLE {name} = (SELECT cast(value AS {data_type}) FROM {{parsed}})",
                parsed=parsed,
            )
            _registered_constants[spark].add(name)
    return col(name)
