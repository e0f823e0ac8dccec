"""Keyed tables for streaming updates, whose write cost scales with the batch size rather than the table size.

Each batch writes only its changed rows, as a new segment. Segments are merged on read, and the newer ones
are compacted to limit the segment count. A large segment is hash-partitioned on its leading key column
into fixed-size *blocks*, so a key lookup reads one block per segment regardless of table size.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    build_key_range_filter,
)
from ticketrail.operators.merge import apply_upserts, max_row_per_key
from ticketrail.parallel import repartition_for_aggregation, sort_in_bounded_partitions
from ticketrail.schemas import BOOLEAN, LONG, LOG_POSITION_SCHEMA, record, select_fields
from ticketrail.storage.tables import BLOCK, Segment, Table
from ticketrail.storage.workspace import materialize

# IDs that differ only in this many low bits share a block, because recent rows tend to change together.
_KEY_LOCALITY_BITS = 8


class _MergeOnReadTable(Table, ABC):
    """Base class for tables that merge rows with the same key at read time."""

    max_segments = 16
    # Below this size, a full table scan is faster than working out which blocks to prune.
    min_bytes_to_prune = 64 * 2**20
    block_bytes = 4 * 2**20
    max_blocks = 2**18

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        storage_schema: StructType,
        key: Sequence[str],
    ):
        super().__init__(spark, path, storage_schema)
        self.key = list(key)
        self.columns = storage_schema.names
        # Segments are immutable, so their sizes and block listings can be cached.
        memoize = lru_cache(4 * self.max_segments)
        self._size = memoize(lambda segment: self._files.size(self.folder(segment)))
        self._block_folders = memoize(self._list_blocks)

    @abstractmethod
    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` into one row per key."""

    @abstractmethod
    def _worth_keeping(self) -> Column:
        """Return a predicate for the merged rows to retain when no older segment remains."""

    def stored(
        self,
        keys: DataFrame,
        before: int | None = None,
        *,
        fetch: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the merged rows matching ``keys``, which contains some or all of the key columns.

        Looking up a few keys in a large table prunes most of it and avoids shuffling the rest. ``keys`` is then
        evaluated several times, so it should be cheap to compute. ``fetch`` limits which value columns are read.
        ``where`` is an extra join condition on the table key and the other columns of ``keys``, applied before merging.
        """
        segments = self.segments(before)
        leading_key = self.key[0]
        join_keys = [name for name in self.key if name in keys.columns]
        if (
            segments
            and sum(map(self._size, segments)) >= self.min_bytes_to_prune
            and leading_key in join_keys
        ):
            folders = [
                folder
                for segment in segments
                for folder in self._folders_with(keys, segment)
            ]
            scanned_df = self._scan_folders(folders)
            rows = scanned_df.filter(build_key_range_filter(keys, leading_key))
            keys = broadcast_if_small(keys)
        else:
            rows = scanned_df = self._scan(segments)
        if fetch is not None:
            rows = rows.drop(
                *(name for name in self.columns if name not in (*self.key, *fetch))
            )
        rows = join_null_safe(rows, keys, join_keys, "left_semi", where)
        return self._combine(segments, rows, scanned_df)

    def compact(self) -> None:
        """Compact all segments into one so that reads need no merge. The table's stream must be stopped."""
        if len(segments := self.segments()) > 1:
            self._merge(segments, 0)

    def _combine(
        self,
        segments: Sequence[Segment],
        rows: DataFrame,
        scanned_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the ``rows`` of ``segments`` by key, with a bounded number of rows per task.

        If ``rows`` was filtered from ``scanned_df``, that is counted instead, which avoids reading column values.
        """
        if len(segments) < 2:
            return rows
        if sum(map(self._size, segments)) >= self.block_bytes:
            rows = repartition_for_aggregation(
                rows, (rows if scanned_df is None else scanned_df).count(), *self.key
            )
        return self._fold(rows)

    def _commit(self, rows: DataFrame, version: int, bulk: bool = False) -> DataFrame:
        # Only earlier versions are compacted, so a retried batch finds its own segment unchanged.
        segment = self._write(
            rows if bulk else rows.sortWithinPartitions(*self.key), version
        )
        if num_blocks := max(self._blocks_for([segment]), int(bulk)):
            staged_df = self._scan([segment])
            segment = self._write(
                self._in_blocks(staged_df, num_blocks, staged_df.count()),
                version,
                version,
                num_blocks,
            )
        prior_segments = self.segments(version)
        if len(prior_segments) >= self.max_segments:
            # A segment is compacted only once the newer ones add up to its size, so each row is rewritten
            # a logarithmic number of times.
            sizes = list(map(self._size, prior_segments))
            start_indices = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            self._merge(prior_segments, next(start_indices, len(prior_segments) - 2))
        return self._scan([segment])

    def _merge(self, segments: Sequence[Segment], start: int) -> None:
        scanned_df = self._scan(segments[start:])
        rows = self._combine(segments[start:], scanned_df)
        if start == 0:
            rows = rows.filter(self._worth_keeping())
        num_blocks = self._blocks_for(segments[start:])
        sorted_df = (
            self._in_blocks(rows, num_blocks, scanned_df.count())
            if num_blocks
            else rows.orderBy(*self.key)
        )
        self._write(sorted_df, segments[-1].last, segments[start].first, num_blocks)
        self._expire(self.segments())

    def _blocks_for(self, segments: Sequence[Segment]) -> int:
        """Return the target block count for ``segments``, or 0 if they are too small to partition."""
        total_bytes = sum(map(self._size, segments))
        is_large = total_bytes >= max(self.min_bytes_to_prune, 2 * self.block_bytes)
        return min(total_bytes // self.block_bytes, self.max_blocks) if is_large else 0

    def _block(self, num_blocks: int) -> Column:
        key_col = self.key[0]
        hash_key = (
            F.shiftright(F.col(key_col).cast(LONG), _KEY_LOCALITY_BITS)
            if self.schema[key_col].dataType == LONG
            else key_col
        )
        return F.pmod(F.xxhash64(hash_key), F.lit(num_blocks)).alias(BLOCK)

    def _in_blocks(self, rows: DataFrame, num_blocks: int, row_count: int) -> DataFrame:
        # Equal-sized range partitions give a typical block one file and split a hot key's block across many.
        return sort_in_bounded_partitions(
            rows.select("*", self._block(num_blocks)), row_count, BLOCK, *self.key
        )

    def _folders_with(self, keys: DataFrame, segment: Segment) -> list[str]:
        """Return the folders of ``segment`` that may contain any of ``keys`` (at most ``max_blocks``)."""
        if not segment.blocks:
            return [self.folder(segment)]
        block_folders = self._block_folders(segment)
        candidate_blocks = keys.select(self._block(segment.blocks)).distinct().collect()
        return [
            block_folders[block]
            for (block,) in candidate_blocks
            if block in block_folders
        ]

    def _list_blocks(self, segment: Segment) -> dict[int, str]:
        folders = self._files.glob(self.folder(segment), f"{BLOCK}=*")
        return {int(folder.rpartition("=")[2]): folder for folder in folders}


class KeyedTable(_MergeOnReadTable):
    """A table with one row per key, where later versions upsert or delete rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(
            spark, path, record(*schema, is_deleted=BOOLEAN, written_in=LONG), key
        )
        self.columns = schema.names

    def create_if_missing(self, rows: DataFrame | None = None) -> None:
        """Create the table with its schema, empty or loaded with ``rows``. Do nothing if it already exists."""
        if not self.exists():
            self.put(self._scan([]) if rows is None else rows, 0)

    def put(
        self, rows: DataFrame, version: int | None = None, *, bulk: bool = False
    ) -> DataFrame:
        """Upsert ``rows``, one per key, and return them as stored. ``is_deleted`` marks deletes.

        Set ``bulk`` if a task may produce too many rows to sort. The rows are then written first and sorted afterwards.
        """
        version = self.next_version() if version is None else version
        input_cols = set(rows.columns)
        defaults = {
            name: F.lit(False if name == "is_deleted" else None)
            for name in set(self.schema.names) - input_cols
        }
        return self._commit(
            rows.withColumns({**defaults, "written_in": F.lit(version)}), version, bulk
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        value_cols = [name for name in self.columns if name not in self.key]
        row = F.struct(*value_cols)
        joined_df = join_null_safe(
            old_df.select(*self.key, row.alias("old")),
            new_df.select(*self.key, row.alias("new")),
            self.key,
            "full",
        )
        changed_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
        self.put(
            changed_df.select(*self.key, "new.*", F.isnull("new").alias("is_deleted")),
            version,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        segments = self.segments(before)
        rows = self._scan(segments[:1]).filter("NOT is_deleted")
        if newer_segments := segments[1:]:
            # The oldest segment holds most of the table, so it only goes through an anti-join.
            updates_df = self._combine(newer_segments, self._scan(newer_segments))
            rows = apply_upserts(rows, updates_df, self.key).filter("NOT is_deleted")
        return rows.selectExpr(*self.columns)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest rows matching ``keys``, excluding deleted keys."""
        return (
            self.stored(keys, before).filter("NOT is_deleted").selectExpr(*self.columns)
        )

    def written(self, version: int) -> DataFrame:
        """Return the rows written by ``version``, which must be the latest, as :meth:`put` returned them."""
        return self._scan(self._newest(version + 1))

    def changes_after(self, version: int | None) -> DataFrame:
        """Return the latest upsert or delete per key written after ``version``, or in any version if it is None."""
        after_version = -1 if version is None else version
        newer_segments = [
            segment for segment in self.segments() if segment.last > after_version
        ]
        rows = self._scan(newer_segments).filter(F.col("written_in") > after_version)
        return self._combine(newer_segments, rows).selectExpr(
            *self.columns, "is_deleted"
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        return max_row_per_key(rows, self.key, "written_in")

    def _worth_keeping(self) -> Column:
        return ~F.col("is_deleted")


class ReplicaTable(KeyedTable):
    """A replica of a source table, maintained from CDC events that may arrive out of order.

    Each row stores its source log position and deletes are retained as tombstones, so a stale,
    late-arriving change can neither overwrite a newer one nor restore a deleted row.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self._values = [name for name in schema.names if name not in key]
        storage_schema = record(
            *schema,
            position=LOG_POSITION_SCHEMA,
            replaced=select_fields(schema, self._values),
        )
        super().__init__(spark, path, storage_schema, key)
        self.columns = schema.names

    def apply(
        self,
        changes: DataFrame,
        version: int | None = None,
        *,
        by_arrival: bool = False,
        pinned: bool = False,
        recall: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply ``changes``, at most one per key, and return those that took effect.

        The ``replaced`` column holds the row's previous values, if it existed. ``recall`` limits which of those
        columns are read; the rest are null. With ``by_arrival``, a change is applied even if the stored row has
        a later log position. Set ``pinned`` to skip checkpointing when ``changes`` is already cheap to re-read.
        """
        version = self.next_version() if version is None else version
        # Tombstones keep the key and null out every value column.
        value_exprs = [
            f"if(is_deleted, NULL, {name}) AS {name}" for name in self._values
        ]
        changes = changes.selectExpr(*self.key, *value_exprs, "position", "is_deleted")
        if self.segments(version):
            changes = changes if pinned else materialize(changes)
            recall = self._values if recall is None else recall
            old_values = ", ".join(
                name if name in recall else f"NULL AS {name}" for name in self._values
            )
            existing_df = self.stored(
                changes.select(*self.key), version, fetch=recall
            ).selectExpr(
                *self.key,
                "position AS stored_position",
                f"if(is_deleted, NULL, struct({old_values})) AS replaced",
            )
            changes = join_null_safe(changes, existing_df, self.key, "left")
            if not by_arrival:
                changes = changes.filter(
                    "stored_position IS NULL OR position >= stored_position"
                )
        return self.put(changes, version)

    def signed(self, applied_changes: DataFrame) -> DataFrame:
        """Convert ``applied_changes`` to signed deltas: ``sign`` is 1 for added rows and -1 for removed rows."""
        added_df = applied_changes.filter("NOT is_deleted").selectExpr(
            *self.columns, "1 AS sign"
        )
        removed_df = applied_changes.filter("replaced IS NOT NULL").selectExpr(
            *self.key, "replaced.*", "-1 AS sign"
        )
        return added_df.unionByName(removed_df)

    def _fold(self, rows: DataFrame) -> DataFrame:
        # A row's previous values are needed only by the batch that wrote it.
        null_struct = F.lit(None).cast(self.schema["replaced"].dataType)
        return super()._fold(rows.drop("replaced")).withColumn("replaced", null_struct)

    def _worth_keeping(self) -> Column:
        return F.lit(True)


class CounterTable(_MergeOnReadTable):
    """Per-key sums, stored as signed deltas per batch so that updates need not read the current totals.

    The first non-key column is a row count; a key whose count returns to zero is treated as deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema, key)
        self._sums = [name for name in schema.names if name not in key]

    def add(self, deltas: DataFrame, version: int) -> DataFrame:
        """Add ``deltas``, with any number of rows per key, and return the non-zero net deltas."""
        return self._commit(self._fold(deltas).filter(self._worth_keeping()), version)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the sums for all keys with a positive count."""
        segments = self.segments(before)
        return self._combine(segments, self._scan(segments)).filter(
            F.col(self._sums[0]) > 0
        )

    def lookup(
        self, keys: DataFrame, before: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the sums for keys that match ``keys`` and the optional join condition ``where``."""
        return self.stored(keys, before, where=where).filter(F.col(self._sums[0]) > 0)

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )

    def _worth_keeping(self) -> Column:
        return F.expr(" OR ".join(f"`{name}` != 0" for name in self._sums))
