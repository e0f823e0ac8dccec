"""Schema evolution for the order stream: add source columns without resetting the checkpoint."""

import zlib
from collections.abc import Iterator
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ticketrail.errors import SettingError
from ticketrail.functions.times import instant
from ticketrail.operators.changes import get_latest_changes, filter_valid_changes
from ticketrail.operators.enrich import with_order_time
from ticketrail.operators.envelope import flatten_change, parse_envelope
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    TEXT,
    TIME,
    minimal_event_schema,
    record,
)
from ticketrail.sources.streams import read_parquet_stream
from ticketrail.sources.tables import read_table
from ticketrail.storage.files import escape_glob
from ticketrail.storage.keyed import ReplicaTable
from ticketrail.storage.lake import bronze_to_messages
from ticketrail.storage.tables import AppendTable, SnapshotTable
from ticketrail.storage.workspace import resolve_output_dir
from ticketrail.streaming.lakehouse import BronzeIngest


class EvolvingOrders(BronzeIngest):
    """Maintains bronze and a table of current orders, extending the base schema with the source columns ``added_fields``.

    ``added_fields`` is a DDL string such as ``channel string, pickup struct<counter: bigint>``. Struct fields are
    flattened into columns, here ``pickup_counter``. Each schema has its own table, and readers switch to a new one
    only once it is fully backfilled. To change the fields, stop the stream and call :meth:`widen` before restarting.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, added_fields: str = ""
    ):
        super().__init__(spark, root)
        self.added_fields = added_fields
        self.added = StructType.fromDDL(added_fields) if added_fields else record()
        leaf_fields = {
            "_".join(path): (".".join(path), data_type)
            for path, data_type in _iter_leaf_fields(self.added)
        }
        base_schema = record(
            *record(order_id=LONG, lsn=LONG, received_at=TIME), *ORDER_SCHEMA[1:]
        )
        if conflicts := {*leaf_fields, *self.added.names} & {
            "id",
            "op",
            "position",
            "is_deleted",
            *base_schema.names,
        }:
            raise SettingError(
                f"An added field cannot be called {', '.join(sorted(conflicts))}"
            )
        self.paths = {name: path for name, (path, _) in leaf_fields.items()}
        schema = record(
            *base_schema,
            **{name: data_type for name, (_, data_type) in leaf_fields.items()},
        )
        schema_hash = zlib.crc32(self.added.json().encode())
        self.orders = ReplicaTable(
            spark, f"{self.root}/orders/shape_{schema_hash:08x}", schema, ["order_id"]
        )
        self.shapes = SnapshotTable(
            spark, f"{self.root}/order_shape", record(added_fields=TEXT)
        )

    @classmethod
    def in_use(cls, spark: SparkSession, root: str) -> "EvolvingOrders":
        """Return the job under ``root`` with the active schema. Readers should use its ``orders`` table."""
        schema_row = cls(spark, root).shapes.read().first()
        return cls(spark, root, schema_row.added_fields if schema_row else "")

    def widen(self) -> Self:
        """Backfill this job's table from bronze if it is out of date, then switch readers to it."""
        if self.in_use(self.spark, self.root).added != self.added:
            if (bronze_version := self.lake.bronze.version()) != self.orders.version():
                self._apply(bronze_to_messages(self.lake.bronze.read()), bronze_version)
            single_row = self.spark.range(1, numPartitions=1)
            self.shapes.overwrite(
                single_row.withColumn("added_fields", F.lit(self.added_fields))
            )
        return self

    def process(self, batch: DataFrame, version: int) -> None:
        self._apply(self.land(batch, version), version)

    def _apply(self, messages: DataFrame, version: int) -> None:
        events = flatten_change(
            parse_envelope(
                repartition_if_needed(messages),
                minimal_event_schema(record(*ORDER_SCHEMA, *self.added)),
            ),
            ORDER_SCHEMA,
        )
        added_columns = {
            name: F.coalesce(f"event.after.{path}", f"event.before.{path}")
            for name, path in self.paths.items()
        }
        changes = filter_valid_changes(
            events.withColumnRenamed("id", "order_id"), "order_id"
        ).withColumns(added_columns)
        latest_changes = get_latest_changes(
            changes, ["order_id"], *self.orders.columns[1:]
        )
        self.orders.apply(with_order_time(latest_changes), version, recall=())


def order_schema_evolution(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    upgrade: str = "2025-03-29",
    added_fields: str = "channel string, pickup struct<counter: bigint>",
) -> DataFrame:
    """Stream the order topic up to the ``upgrade`` time, add ``added_fields`` to the schema, and stream the rest.

    Returns the current orders. Rows flagged ``backfilled`` got their added columns from bronze. The stored
    messages are replayed in two appends to simulate broker delivery before and after the upgrade.
    """
    out, messages = resolve_output_dir(spark, out), read_table(
        spark, source, "order_messages"
    )
    is_before_upgrade = F.col("received_at") < instant(upgrade)
    topic = AppendTable(spark, f"{out}/topic", MESSAGE_SCHEMA)
    base_job, evolved_job = (
        EvolvingOrders(spark, f"{out}/lake", fields) for fields in ("", added_fields)
    )
    if topic.version() != 1:
        topic.append(messages.filter(is_before_upgrade), 0)
        base_job.run_to_end(read_parquet_stream(spark, escape_glob(topic.path)))
    evolved_job.widen()
    topic.append(messages.filter(~is_before_upgrade), 1)
    orders = evolved_job.run_to_end(
        read_parquet_stream(spark, escape_glob(topic.path))
    ).orders.read()
    return orders.withColumn("backfilled", is_before_upgrade).drop("received_at")


def _iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType
