"""Global order over a distributed table without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. These helpers deal the rows into ranges of the order instead, sort every
range in a task of its own, and save the rows with their range and their place
in it. What remains is to add the totals of all earlier ranges, a table of one
row for each range and group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.session import work_path

#: Bits of the place in a range; the number of the range stands above them.
PLACE_BITS = 33


def _sorted_ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _saved(ordered: DataFrame) -> DataFrame:
    """The rows as saved, with ``_range`` and ``_place`` from their partitions."""
    path = work_path(ordered.sparkSession, "order", unique=True)
    ordered.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    return ordered.sparkSession.read.parquet(path).withColumns({
        "_range": F.shiftright("_id", PLACE_BITS),
        "_place": F.col("_id").bitwiseAND(F.lit(2**PLACE_BITS - 1))}).drop("_id")


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "rn",
                      group_cols: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order of ``order_cols``
    (restarting at 1 for each value of the low-cardinality ``group_cols``).

    The order columns must be unique together (within a group)."""
    groups = list(group_cols or [])
    saved = _saved(_sorted_ranges(df, [*groups, *order_cols]))
    ranges = saved.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(*[F.col(g).alias(f"_group_{g}") for g in groups], F.col("_range").alias("_r"),
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col("_range") == F.col("_r")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    return saved.join(F.broadcast(shifts), same).withColumn(name, F.col("_place") + F.col("_shift")).select(*df.columns, name)


def segment_numbers(df: DataFrame, order_cols: list[str], starts: Column, name: str) -> DataFrame:
    """Add ``name``, a number that rises by one at every row where ``starts`` is
    true, in the order of ``order_cols``. Equal numbers thus mark the rows from
    one start to the next."""
    flagged = df.withColumn("_starts", starts.cast("long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                numbers = pc.cumulative_sum(batch["_starts"], start=total)
                total = numbers[-1].as_py()
                yield pa.record_batch([*batch.columns[:-1], numbers], batch.schema.names)

    saved = _saved(_sorted_ranges(flagged, order_cols).mapInArrow(count, flagged.schema))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    shifts = saved.groupBy(F.col("_range").alias("_r")).agg(F.max("_starts").alias("_n")).select(
        "_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    return saved.join(F.broadcast(shifts), F.col("_range") == F.col("_r")).withColumn(
        name, F.col("_starts") + F.col("_shift")).select(*df.columns, name)
