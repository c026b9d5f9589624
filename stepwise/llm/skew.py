"""Joins whose keys may be shared by a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No more than this many keys can hold over one in so many rows.
MAX_HOT_KEYS = 10_000


def join_counted(rows: DataFrame, counted: DataFrame, key: str, total: int, n: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row for each key
    and in ``n`` how many of the ``total`` rows hold it.

    Keys with over ``total`` / 10,000 rows, of which there are fewer than
    10,000 whatever the input, are sent to all tasks, so their rows stay where
    they are. The rest meet in a shuffle, in which no key is large.
    """
    is_hot = F.col(n) * MAX_HOT_KEYS > total
    hot = counted.where(is_hot)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(counted.where(~is_hot), key))
