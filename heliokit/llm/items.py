"""Runs of items kept as numbers, each with a list of what its numbers mean.

A task turns a stretch of text into numbers that count only within the stretch, and
lists each distinct item once. Corpus-wide totals come from these lists, and
``looked_up`` brings what is known about an item back to the stretches that hold it.
Neither needs a table of all items in one place.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stretch_ids():
    """Numbers for the stretches that a task makes; no other task gives the same ones."""
    return count(TaskContext.get().partitionId() << 32)


def listed(values: pa.Array | np.ndarray) -> pa.Array:
    """One row that holds all ``values`` as its list."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def structs(**fields) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in fields.values()], list(fields))


def listed_items(stretches: DataFrame) -> DataFrame:
    """One row for each item of each stretch, with its number there as ``place``."""
    kept = [c for c in ("stretch", "lang") if c in stretches.columns]
    return stretches.select(*kept, F.posexplode("items").alias("place", "item")).select(*kept, "place", "item.*")


def looked_up(stretches: DataFrame, found: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """The stretches with ``known``, a list of ``value`` for their items, looked up in ``found`` by ``keys``.

    Items for which ``value`` is null are not in the list; it is empty or null where none is left.
    """
    known = listed_items(stretches).join(found, keys, "left").groupBy("stretch").agg(F.collect_list(value).alias("known"))
    return stretches.join(known, "stretch", "left")
