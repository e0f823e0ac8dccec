"""Recovery for the main streaming job: restart after a crash, or bootstrap from state rebuilt in batch."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import instant
from ticketrail.operators.changes import order_changes, order_state
from ticketrail.sources.streams import stream_in_batches, read_table_stream
from ticketrail.sources.tables import FolderSource
from ticketrail.storage.lake import Lake
from ticketrail.storage.workspace import resolve_output_dir
from ticketrail.streaming.lakehouse import OrderLakehouse


class CrashingLakehouseJob(OrderLakehouse):
    """Injects a failure from version ``crash_from`` on, after writing bronze, silver and serving but before gold."""

    crash_from = 2
    crashed = False

    def write_gold(
        self, silver_rows: DataFrame, applied_changes: DataFrame, version: int
    ) -> None:
        if version >= self.crash_from:
            self.crashed = True
            raise RuntimeError(
                f"Recovery drill: stopping on purpose in the middle of version {version}"
            )
        super().write_gold(silver_rows, applied_changes, version)


def compute_layer_totals(lake: Lake) -> DataFrame:
    """Return one row of reconciliation totals across all layers, to detect data loss or duplication."""
    bronze = lake.bronze.read()
    serving = lake.serving.read()
    totals = {
        "bronze_rows": bronze.select(F.count("*")),
        "bronze_null_rows": bronze.select(F.count_if(F.isnull("json"))),
        "silver_orders": lake.silver.read().select(F.count_distinct("order_id")),
        "serving_rows": serving.select(F.count("*")),
        "serving_quantity": serving.select(F.sum("quantity")),
        **{
            f"gold_{label}_orders": gold.read().select(F.sum("total_orders"))
            for label, gold in lake.gold.items()
        },
    }
    single_row = lake.spark.range(1, numPartitions=1)
    return single_row.select(
        *(
            F.coalesce(total.scalar(), F.lit(0)).alias(name)
            for name, total in totals.items()
        )
    )


def order_stream_restart(
    spark: SparkSession, source: str, out: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Crash the main streaming job mid-batch, restart it twice, and return the totals for every layer.

    This recovery drill uses real messages and storage to show that a crash causes no data loss or duplication.
    """
    out = resolve_output_dir(spark, out)
    tables = FolderSource(spark, str(source))
    stream = stream_in_batches(tables, out, batches)

    crashing_job = CrashingLakehouseJob(spark, out, tables)
    try:
        crashing_job.run_to_end(stream)
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise
    OrderLakehouse(spark, out, tables).run_to_end(stream)
    return compute_layer_totals(
        OrderLakehouse(spark, out, tables).run_to_end(stream).lake
    )


def order_lakehouse_bootstrap(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    handover: str = "2025-03-17",
) -> DataFrame:
    """Bootstrap a lake from a batch rebuild of the messages before ``handover``, and stream only the rest.

    The serving table matches the result of streaming everything, without copying months of history
    into bronze and silver.
    """
    tables = FolderSource(spark, str(source))
    is_before_handover = F.col("received_at") < instant(handover)
    job = OrderLakehouse(spark, out, tables)
    if not job.lake.bronze.exists():
        job.bootstrap(
            order_state(
                order_changes(tables.read("order_messages").filter(is_before_handover))
            )
        )
    return job.run_to_end(
        read_table_stream(spark, source, "order_messages").filter(~is_before_handover)
    ).lake.serving.read()
