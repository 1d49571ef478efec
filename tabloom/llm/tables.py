"""Tables that a job writes between its steps, and joins that broadcast only what is measured small."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.session import work_dir

#: Rows that a side of a join may have to be sent to every executor.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier
    step, and Spark knows the table's true size when it plans a join.
    """
    path = f"{work_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for a broadcast join if it has at most ``most`` rows; beyond that Spark shuffles it."""
    return F.broadcast(table) if table.count() <= most else table


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` reads it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; unlike a number given out by a task it is the same after a retry."""
    return F.xxhash64(*columns)
