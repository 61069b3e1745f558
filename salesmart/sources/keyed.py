"""A range-partitioned table with upserts and deletes that rewrite only the affected key ranges.

Each row stores the event that last updated it, and deleted rows are kept as tombstones. Changes can
therefore be batched, reordered or replayed, and the state does not grow with the number of events.

A full load writes all rows as a single range, without a shuffle. When a merge rewrites an oversized
range, it is split into smaller ones. The manifest lists one folder per range.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesmart.operators.bloom import split_by_keys, bloom_anti_join
from salesmart.operators.summaries import approx_quantiles
from salesmart.schema import FLAG, ID, INSTANT
from salesmart.sources.scratch import materialize, allocate_scratch_folder
from salesmart.sources.versioned import StagedWrite, VersionedTable

IS_VOID = "is_void"

_MERGED_IN = "merged_in"
_METADATA_COLUMNS = {
    "changed_at": INSTANT,
    "event_id": ID,
    IS_VOID: FLAG,
    _MERGED_IN: ID,
}
_BOUNDS_NOTE = "bounds"
_RANGE_ROWS_NOTE = "range_rows"
_MIN_KEY = -(2**63)
# Target rows per range, increased if the table would otherwise exceed `_NUM_KEY_RANGES` ranges.
_RANGE_ROWS = 2_000_000
_NUM_KEY_RANGES = 2000


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the internal merge columns, if ``df`` has a tombstone flag."""
    if IS_VOID not in df.columns:
        return df
    return df.filter(f"{IS_VOID} IS NOT TRUE").drop(IS_VOID, _MERGED_IN)


class KeyedTable(VersionedTable):
    """A versioned table whose ``key`` column is a unique, non-null integer."""

    def __init__(self, spark: SparkSession, location: str, key: str):
        super().__init__(spark, location)
        self.key = key

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return live rows, with the ``changed_at`` and ``event_id`` of their last update, if any."""
        return drop_tombstones(self._states(partitions))

    def states_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows and tombstones for the keys in ``lookup_df``, reading only their ranges."""
        keys_df = lookup_df.select(self.key)
        candidates_df, _ = split_by_keys(
            self._states(self._ranges_hit(keys_df)), keys_df, self.key
        )
        return candidates_df.join(keys_df, self.key, "left_semi")

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows upserted or deleted by merges after the given version."""
        return self._states().filter(F.col(_MERGED_IN) > version)

    def unseen(self, changes_df: DataFrame) -> DataFrame:
        """Return changes that have a new key or are newer than the last event applied to their key."""
        event_order = F.struct("changed_at", "event_id")
        applied_df = self.states_of(changes_df).select(
            self.key, event_order.alias("known_order")
        )
        is_newer = F.isnull("known_order") | (event_order > F.col("known_order"))
        return (
            changes_df.join(applied_df, self.key, "left")
            .filter(is_newer)
            .select(*changes_df.columns)
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Atomically apply the `unseen` changes. Keys in ``changes_df`` must be unique.

        A change has the table's columns plus ``changed_at`` and ``event_id``; ``is_void`` marks a
        delete. A change without event metadata is inserted only if its key has never existed.
        """
        base_version = self._existing()
        changes_df = self._states(()).unionByName(changes_df, allowMissingColumns=True)
        with allocate_scratch_folder(self.spark, "merge") as scratch_folder:
            changes_df = materialize(
                self.unseen(materialize(changes_df, scratch_folder)), scratch_folder
            )
            if changes_df.isEmpty():
                return
            affected_ranges = self._ranges_hit(changes_df)
            unchanged_df = bloom_anti_join(
                self._states(affected_ranges), changes_df, self.key
            )
            next_version = F.lit(base_version.number + 1).cast(ID)
            merged_df = changes_df.withColumn(_MERGED_IN, next_version).unionByName(
                unchanged_df
            )
            self._amend(
                base_version,
                base_version.folders_outside(affected_ranges),
                *self._draft_in_ranges(merged_df),
            )

    def replace_in_ranges(self, df: DataFrame) -> None:
        """Overwrite the table, range-partitioning it now rather than during the first merge."""
        self.publish(*self._draft_in_ranges(df))

    def _draft_in_ranges(self, df: DataFrame) -> tuple[StagedWrite, dict]:
        layout = self._layout_for(df)
        writer = VersionedTable(
            self.spark, self.location.path, self._range(layout[_BOUNDS_NOTE])
        )
        is_single_range = len(layout[_BOUNDS_NOTE]) == 1
        return writer.draft(df if is_single_range else writer.evenly_sized(df)), layout

    def _states(self, ranges: Collection[str] | None = None) -> DataFrame:
        version = self._existing()
        missing_cols = (
            name for name in _METADATA_COLUMNS if name not in version.schema.names
        )
        fields = [
            *version.schema,
            *(StructField(name, _METADATA_COLUMNS[name]) for name in missing_cols),
        ]
        return self._read(version.folders_in(ranges), StructType(fields))

    def _ranges_hit(self, df: DataFrame) -> set[str]:
        bounds = self.note(_BOUNDS_NOTE)
        if not bounds or len(bounds) == 1:
            return self.partitions()
        return {row[0] for row in df.select(self._range(bounds)).distinct().collect()}

    def _range(self, bounds: list[int]) -> Column:
        """Return a key's partition value: the largest bound <= the key, found by binary search."""
        if len(bounds) == 1:
            return F.lit(str(bounds[0]))
        bounds_array = F.lit(np.array(bounds, np.int64))

        def advance_index(index: Column, step: Column) -> Column:
            can_advance = F.get(bounds_array, index + step) <= F.col(self.key)
            return F.when(can_advance, index + step).otherwise(index)

        step_sizes = F.lit(
            [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
        )
        return F.get(
            bounds_array, F.aggregate(step_sizes, F.lit(0), advance_index)
        ).cast("string")

    def _layout_for(self, df: DataFrame) -> dict:
        """Compute range lower bounds, splitting ranges with at least twice the target row count."""
        bounds = self.note(_BOUNDS_NOTE) or [_MIN_KEY]
        keys_df = df.select(self.key, self._range(bounds).alias("range"))
        row_counts = dict(keys_df.groupBy("range").count().collect())
        target_rows = self.note(_RANGE_ROWS_NOTE) or max(
            _RANGE_ROWS, sum(row_counts.values()) // _NUM_KEY_RANGES
        )
        oversized = {
            name: count
            for name, count in row_counts.items()
            if count >= 2 * target_rows
        }
        if oversized:
            num_ranges = sum(oversized.values()) // target_rows
            probabilities = [i / num_ranges for i in range(1, num_ranges)]
            oversized_df = keys_df.filter(F.col("range").isin(*oversized))
            split_points = (
                approx_quantiles(oversized_df, [], F.col(self.key), probabilities)
                .first()
                .quantiles
            )
            bounds = sorted({*bounds, *split_points})
        return {_BOUNDS_NOTE: bounds, _RANGE_ROWS_NOTE: target_rows}
