"""Distributed row numbers, running totals and lag/lead for windows too large for one task.

A window function processes each group, or the whole table if unpartitioned, in a single task. This
module range-partitions the rows into similarly sized partitions (slices), regardless of group
boundaries. Each is processed independently, and one summary row per partition propagates results
across partition boundaries. There is one partition per task, which bounds the amount of data that
is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.labels import all_of
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import materialize

SLICE = "_slice"

_CARRY = "_carried"


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Materialize and add 1-based row numbers in one shuffle. ``order_by`` must have no ties."""
    # Spark's generated IDs are consecutive within a partition, so each only needs an offset.
    id_cols = {
        SLICE: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        indexed_df.groupBy(SLICE).agg(F.count("*"), F.max(output_col)).collect()
    )
    offsets = np.zeros(
        1 + max((row[SLICE] for row in partition_stats), default=0), np.int64
    )
    cumulative_count = 0
    for partition_id, count, max_id in partition_stats:
        cumulative_count += count
        offsets[partition_id] = cumulative_count - max_id
    return indexed_df.withColumn(
        output_col, F.col(output_col) + F.get(F.lit(offsets), SLICE)
    ).drop(SLICE)


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order with no ties, optionally grouped by non-null keys."""

    order: Sequence[str]
    group: Sequence[str] = ()

    def sliced(
        self, df: DataFrame, scratch_dir: ManagedFolder | None = None
    ) -> DataFrame:
        """Range-partition the rows and add the partition ID required by the other methods.

        Materializing fixes the range boundaries, which Spark may otherwise change between
        evaluations. The result is safe to filter.
        """
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned_df.withColumn(SLICE, F.spark_partition_id()), scratch_dir
        )

    def with_running_totals(
        self, partitioned_df: DataFrame, **values: Column
    ) -> DataFrame:
        """Add a per-group running total for each named expression, including the current row."""
        keys = [SLICE, *self.group]
        preceding_window = _preceding_rows(
            Window.partitionBy(*self.group).orderBy(SLICE)
        )
        sums = (
            F.sum(F.sum(value)).over(preceding_window).alias(name)
            for name, value in values.items()
        )
        # Only groups that cross a boundary need an offset, so there is at most one per partition.
        offsets_df = (
            partitioned_df.groupBy(*keys)
            .agg(
                F.when(F.count("*").over(preceding_window) > 0, F.struct(*sums)).alias(
                    _CARRY
                )
            )
            .filter(F.col(_CARRY).isNotNull())
        )
        running_window = Window.partitionBy(*keys).orderBy(*self.order)
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_totals = {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }
        global_totals = {
            name: F.col(name) + F.zeroifnull(f"{_CARRY}.{name}") for name in values
        }
        return (
            partitioned_df.withColumns(local_totals)
            .join(F.broadcast(offsets_df), keys, "left")
            .withColumns(global_totals)
            .select(*partitioned_df.columns, *values)
        )

    def with_position(self, partitioned_df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.with_running_totals(partitioned_df, **{output_col: F.lit(1)})

    def with_previous(
        self, partitioned_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the last non-null value of ``input_col`` from the group's preceding rows."""
        entry = F.when(F.col(input_col).isNotNull(), self._entry(input_col))
        local_entry = F.last(entry, ignorenulls=True).over(
            _preceding_rows(self._within_slice())
        )
        boundary_entry = F.last(F.max(entry), ignorenulls=True).over(
            _preceding_rows(Window.orderBy(SLICE))
        )
        return self._with_neighbour(
            partitioned_df, local_entry, boundary_entry, output_col
        )

    def with_next(
        self, partitioned_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the value of ``input_col`` from the group's next row."""
        entry = self._entry(input_col)
        local_entry = F.lead(entry).over(self._within_slice())
        boundary_entry = F.lead(F.min(entry)).over(Window.orderBy(SLICE))
        return self._with_neighbour(
            partitioned_df, local_entry, boundary_entry, output_col
        )

    def _entry(self, input_col: str) -> Column:
        return F.struct(*self.group, *self.order, F.col(input_col).alias("_value"))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE).orderBy(*self.group, *self.order)

    def _with_neighbour(
        self,
        df: DataFrame,
        local_entry: Column,
        boundary_entry: Column,
        output_col: str,
    ) -> DataFrame:
        boundary_df = df.groupBy(SLICE).agg(boundary_entry.alias(_CARRY))
        joined_df = df.withColumn(output_col, local_entry).join(
            F.broadcast(boundary_df), SLICE, "left"
        )
        neighbour = F.coalesce(output_col, _CARRY)
        same_group = all_of(neighbour[key] == F.col(key) for key in self.group)
        return joined_df.select(
            *df.columns, F.when(same_group, neighbour["_value"]).alias(output_col)
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
