"""Builders for small test tables and CDC messages."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketrail.schemas import MESSAGE_SCHEMA
from ticketrail.sources.tables import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2025, 2, 1, 12)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def to_epoch_millis(timestamp: datetime) -> int:
    return to_epoch_micros(timestamp) // 1000


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables) -> str:
    """Write source tables to ``folder`` as Parquet. Omitted tables are empty; tables passed as None are skipped."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        if (rows := tables.pop(name, ())) is not None:
            pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def event(
    op: str, key: int, lsn: int | None, commit_time: datetime = NOON, **fields
) -> dict:
    """Build a CDC event. The row is the before image for deletes and the after image otherwise."""
    image = "before" if op == "d" else "after"
    return {
        image: {"id": key, **fields},
        "source": {"lsn": lsn, "ts_ms": to_epoch_millis(commit_time)},
        "op": op,
        "ts_ms": to_epoch_millis(commit_time),
    }


def messages(
    values, table: str = "orders", first_offset: int = 0, received_at: datetime = NOON
) -> list[dict]:
    """Build messages at consecutive offsets. Events get an envelope, strings pass through, and None is a tombstone."""
    serialized_values = [
        json.dumps({"schema": None, "payload": v}) if isinstance(v, dict) else v
        for v in values
    ]
    return [
        {
            "msg_value": None if text is None else text.encode(),
            "topic": f"dining.public.{table}",
            "msg_partition": 0,
            "msg_offset": offset,
            "received_at": received_at,
        }
        for offset, text in enumerate(serialized_values, first_offset)
    ]


class FakeTopic:
    """A directory-backed test topic that writes each batch of rows as one Parquet file."""

    def __init__(self, folder: Path, schema: StructType = MESSAGE_SCHEMA):
        folder.mkdir()
        self.path = str(folder)
        self.schema = schema
        self._files = 0
        self._rows = 0

    def deliver(self, rows) -> None:
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        staging_path = Path(self.path, "_incoming")
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(staging_path.with_name(f"{self._files}.parquet"))
        self._files += 1
        self._rows += len(rows)

    def send(self, *values, table: str = "orders") -> None:
        self.deliver(messages(values, table, self._rows))


def get_data_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of each non-checkpoint file under ``folder``, for detecting writes."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        path: path.stat().st_mtime_ns
        for path in files
        if "checkpoint" not in path.relative_to(folder).parts
    }
