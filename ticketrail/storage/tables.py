"""Versioned output tables on plain Parquet, with idempotent writes and safe concurrent reads.

Every write goes to a new ``versions=.../segment=...`` folder and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is modified in place, so writes are atomic even on object stores, and
partial output from a failed write is never read. Writing a version that already exists is a no-op,
which makes micro-batch retries idempotent. Each ``versions`` folder holds a fixed range of versions,
so a write lists a bounded number of folders regardless of the length of the table's history.

Each table supports only one writer at a time.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketrail.parallel import run_concurrently
from ticketrail.schemas import LONG, record
from ticketrail.storage.files import FileSystem, escape_glob

MAX_ROWS_PER_FILE = 5_000_000
VERSIONS_PER_FOLDER = 256
BLOCK = "block"


class Segment(NamedTuple):
    """A committed write covering versions ``first`` to ``last``. A compacted segment spans several versions.

    If ``blocks`` is non-zero, the rows are partitioned by key into that many folders.
    """

    first: int
    last: int
    blocks: int
    name: str

    @classmethod
    def new(cls, first: int, last: int, num_blocks: int) -> "Segment":
        return cls(
            first,
            last,
            num_blocks,
            f"segment={last:010d}-{first:010d}-{num_blocks}-{uuid.uuid4().hex[:12]}",
        )

    @classmethod
    def parse(cls, name: str) -> "Segment":
        last, first, num_blocks, _ = name.removeprefix("segment=").split("-")
        return cls(int(first), int(last), int(num_blocks), name)


class Table:
    """A table stored as a folder of segments. If no schema is declared, it is taken from the first write."""

    # How long to retain a superseded segment so that in-flight queries can finish reading it.
    retention_seconds: float = 3600

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._superseded_since: dict[Segment, float | None] = {}

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def segments(self, before: int | None = None) -> list[Segment]:
        """Return the segments that cover all versions below ``before`` exactly once, oldest first."""
        return list(self._newest_first(before))[::-1]

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written yet."""
        return next((segment.last for segment in self._newest_first(None)), None)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() is not None

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def folder(self, segment: Segment) -> str:
        """Return the folder path of ``segment``."""
        return f"{self._range_folder(segment.last)}/{segment.name}"

    def _range_folder(self, version: int) -> str:
        return f"{self.path}/versions={_version_range_start(version):010d}"

    def _complete(self, version: int, pattern: str) -> list[Segment]:
        """List the committed segments matching ``pattern`` in the version range that contains ``version``."""
        markers = self._files.glob(
            self._range_folder(version), f"segment={pattern}/_SUCCESS"
        )
        return [Segment.parse(marker.split("/")[-2]) for marker in markers]

    def _newest_first(self, before: int | None) -> Iterator[Segment]:
        """Yield the segments below version ``before``, newest first, listing version ranges lazily."""
        while before != 0:
            segments = [] if before is None else self._complete(before - 1, "*")
            if not segments:
                range_starts = (
                    int(folder.rpartition("=")[2])
                    for folder in self._files.glob(self.path, "versions=*")
                )
                range_ends = (start + VERSIONS_PER_FOLDER for start in range_starts)
                before = max(
                    (end for end in range_ends if before is None or end < before),
                    default=0,
                )
                continue
            for segment in sorted(
                segments, key=lambda s: (-s.last, s.first, -s.blocks, s.name)
            ):
                if segment.last < before:
                    yield segment
                    before = segment.first
            before = min(before, _version_range_start(segments[0].last))

    def _newest(self, before: int | None) -> list[Segment]:
        """Return a list containing the latest segment below version ``before``, if any."""
        return list(islice(self._newest_first(before), 1))

    def _write(
        self,
        rows: DataFrame,
        version: int | None,
        first: int | None = None,
        num_blocks: int = 0,
    ) -> Segment:
        """Write ``rows`` as ``version`` (the next one by default), unless that segment is already committed."""
        last = self.next_version() if version is None else version
        first = last if first is None else first
        if self.schema is None:
            self.schema = rows.schema
        if existing_segments := self._complete(
            last, f"{last:010d}-{first:010d}-{num_blocks}-*"
        ):
            return min(existing_segments)
        segment = Segment.new(first, last, num_blocks)
        schema = record(*self.schema, **{BLOCK: LONG}) if num_blocks else self.schema
        (
            rows.selectExpr(*schema.names)
            .to(schema)
            .write.format(self.file_format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .partitionBy(*([BLOCK] if num_blocks else self.partition_by))
            .save(self.folder(segment))
        )
        self._superseded_since[segment] = None
        return segment

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan_folders([self.folder(segment) for segment in segments])

    def _scan_folders(self, folders: Sequence[str]) -> DataFrame:
        if self.schema is None and not folders:
            raise FileNotFoundError(f"No complete version under {self.path}")
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        patterns = [escape_glob(folder) for folder in folders]
        reader = self.spark.read.format(self.file_format).option("basePath", self.path)
        if self.schema is None:
            return reader.load(patterns).drop("versions", "segment")
        # Only some segments have block folders, so partition discovery must not infer a column from them.
        reader = reader.option("recursiveFileLookup", not self.partition_by)
        return reader.schema(self.schema).load(patterns).selectExpr(*self.schema.names)

    def _expire(self, live_segments: Sequence[Segment]) -> None:
        """Delete superseded segments written by this instance once their retention period has elapsed."""
        now = time.monotonic()
        for segment in self._superseded_since.keys() - set(live_segments):
            superseded_at = self._superseded_since[segment] = (
                self._superseded_since[segment] or now
            )
            if now - superseded_at >= self.retention_seconds:
                self._files.remove(self.folder(segment))
                del self._superseded_since[segment]


class AppendTable(Table):
    """An append-only table."""

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self._scan([self._write(rows, version)])

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those appended in versions below ``before``."""
        return self._scan(self.segments(before))

    def read_version(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``, if any."""
        return self._scan(self._complete(version, f"{version:010d}-*"))

    def read_last_append(self, before: int | None = None) -> DataFrame:
        """Return the rows of the latest append below version ``before``."""
        return self._scan(self._newest(before))


class SnapshotTable(Table):
    """A table that is fully overwritten by each write. The previous snapshot stays readable during the write."""

    def overwrite(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        segment = self._write(rows, version)
        self._expire([s for s in self._superseded_since if s.last >= segment.last])
        return self._scan([segment])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, considering only versions below ``before`` if given."""
        return self._scan(self._newest(before))

    def location(self) -> str:
        """Return the latest snapshot's folder, so readers that are not version-aware can load its files directly."""
        if not (latest_segments := self._newest(None)):
            raise FileNotFoundError(f"No complete version under {self.path}")
        return self.folder(*latest_segments)


class ExportTable(SnapshotTable):
    """A snapshot table for external readers that load the whole folder. Only the latest snapshot is visible.

    Older snapshots are archived under ``_earlier``, which Spark, Hive and Arrow ignore as a hidden path.
    """

    def overwrite(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        segment = self._write(rows, version)
        for folder in self._files.glob(self.path, "versions=*/segment=*"):
            if not folder.endswith(segment.name):
                self._files.move_into(folder, f"{self.path}/_earlier")
        return self._scan([segment])


class PartitionedTable(Table):
    """A table with dynamic partition overwrite: each write replaces only the partitions it has rows for."""

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``rows``."""
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        self._write(rows.hint("rebalance", *self.partition_by), None)
        self._expire(list(self._live_folders()))

    def read(self) -> DataFrame:
        """Return the latest data for every partition."""
        return self._scan_folders(
            [folder for folders in self._live_folders().values() for folder in folders]
        )

    def _live_folders(self) -> dict[Segment, list[str]]:
        """Map each live segment to its folders that have not been superseded by a later segment."""
        if len(segments := self.segments()) == 1:
            return {segments[0]: [self.folder(segments[0])]}
        partition_glob = "/".join(f"{column}=*" for column in self.partition_by)
        superseded: set[str] = set()
        live_folders = {}
        for segment in reversed(segments):
            root = self.folder(segment)
            partitions = {
                path.partition(segment.name)[2]
                for path in self._files.glob(root, partition_glob)
            }
            if live := partitions - superseded:
                live_folders[segment] = (
                    [root]
                    if live == partitions
                    else [root + partition for partition in sorted(live)]
                )
            superseded |= partitions
        return live_folders


def publish(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Overwrite the :class:`SnapshotTable` at ``path`` with ``rows`` and return them as stored."""
    return SnapshotTable(rows.sparkSession, path, **layout).overwrite(rows)


def export(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Overwrite the :class:`ExportTable` at ``path`` with ``rows`` and return them as stored."""
    return ExportTable(rows.sparkSession, path, **layout).overwrite(rows)


def publish_all(folder: str, **tables: DataFrame) -> None:
    """Publish ``tables`` concurrently, each under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(publish, rows, f"{folder}/{name}") for name, rows in tables.items()),
    )


def _version_range_start(version: int) -> int:
    return version - version % VERSIONS_PER_FOLDER
