"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardsift.operators.groups import components
from cardsift.sources.workspace import saved

__all__ = ["SALTS", "components", "left_join_hot", "only_table", "portions", "release_memory", "saved"]

#: Ways to split a key that many rows may share.
SALTS = 16


Table = TypeVar("Table")


@lru_cache(1)
def only_table(kind: Callable[[str], Table], file: str) -> Table:
    """A worker's table of remembered words. Python workers live on between jobs, so one
    table is held at a time; ``only_table.cache_clear()`` frees it before other large work."""
    return kind(file)


def release_memory() -> None:
    """Give the memory that a worker no longer uses back to the machine: idle workers
    live on beside the executor's own memory, while jobs without Python run."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def portions(sizes: Sequence[int] | np.ndarray, most: int) -> Iterator[slice]:
    """Neighbouring items whose sizes add up to about ``most``; a larger item begins its portion."""
    block = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(block)])


def left_join_hot(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join to a lookup with one row per key, when one key may hold much of ``rows``.

    The rows of a key are dealt over SALTS parts by the column ``spread_by``,
    and the lookup is repeated for each part.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(spread, [key, "_salt"], "left").drop("_salt")
