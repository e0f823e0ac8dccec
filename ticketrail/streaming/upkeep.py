"""Lake maintenance jobs: layer previews, consistency audits and change feed export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.changes import (
    compute_net_changes,
    order_changes,
    upserted_orders,
)
from ticketrail.operators.enrich import document_json, with_order_time
from ticketrail.operators.envelope import ImageRule, parse_order_events
from ticketrail.operators.joins import union_all
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import ORDER_FIELDS
from ticketrail.storage.lake import Lake, bronze_to_messages
from ticketrail.storage.tables import AppendTable
from ticketrail.storage.workspace import materialize
from ticketrail.streaming.lakehouse import sync_lake


def preview_layers(lake: Lake) -> dict[str, DataFrame]:
    """Return the latest batch at each stage of the ``lake``, keyed by title, for manual inspection."""
    version = lake.bronze.version()
    if version is None:
        raise FileNotFoundError(f"No batch has been landed under {lake.root}")
    bronze_batch = lake.bronze.read_version(version)
    events = parse_order_events(bronze_to_messages(bronze_batch))
    return {
        "progress": lake.progress.read_version(version),
        "raw messages": bronze_batch,
        "parsed events": events.select("op", "order_id", *ORDER_FIELDS, "lsn"),
        "operations": events.groupBy("op").count(),
        "silver": lake.silver.read_version(version),
        **{
            f"gold by {label}": gold.read().orderBy(F.desc("total_orders"))
            for label, gold in lake.gold.items()
        },
    }


def audit_layers(lake: Lake, image: ImageRule = "field") -> DataFrame:
    """Recompute each layer of an idle ``lake`` from its upstream layer and count the mismatches.

    Returns one row per ``layer``, with the number of distinct rows ``compared`` and the ``mismatches``
    among them: missing, unexpected or duplicate rows. Dimension names are excluded because they may
    legitimately change after a document is written. A lake that was bootstrapped, or that applies
    batches in arrival order, is expected to differ from its bronze layer.
    """
    bronze = lake.bronze.read()
    serving = lake.serving.read()
    offsets = bronze.select("topic", "msg_partition", "msg_offset").dropna()
    changes = order_changes(
        repartition_if_needed(bronze_to_messages(bronze)), image=image
    )
    upserts = upserted_orders(
        materialize(
            with_order_time(compute_net_changes(changes, ["order_id"], *ORDER_FIELDS))
        )
    )
    current = upserts.filter(
        "delete_position IS NULL OR upsert_position > delete_position"
    )

    fields = ["order_id", *ORDER_FIELDS]
    layers = {
        "bronze": (offsets, offsets.distinct()),
        "silver": (
            lake.silver.read().select("order_id").distinct(),
            upserts.select("order_id"),
        ),
        "serving": (serving.select(*fields), current.select(*fields)),
        **{
            f"gold_{label}": (gold.read(), serving.groupBy(label).count())
            for label, gold in lake.gold.items()
        },
    }
    return union_all(
        _compare_layer(layer, *df_pair) for layer, df_pair in layers.items()
    )


def to_bulk_requests(changes: DataFrame) -> DataFrame:
    """Serialize changed documents as ``request`` strings in the NDJSON bulk format used by search stores.

    An ``index`` request has two lines, the action and the document; a ``delete`` has only the action.
    """
    action = F.when(F.col("is_deleted"), "delete").otherwise("index")
    header = F.concat(
        F.lit('{"'),
        action,
        F.lit('":{"_id":"'),
        F.col("order_id").cast("string"),
        F.lit('"}}'),
    )
    request = F.concat_ws("\n", header, F.when(~F.col("is_deleted"), document_json()))
    return changes.select("order_id", action.alias("action"), request.alias("request"))


def lake_consistency_audit(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Sync the lake with the order topic, then validate each layer against its upstream layer.

    Gold aggregates are updated incrementally and never recomputed, so a corrupt file or a manual edit
    would otherwise go undetected indefinitely. A consistent lake has no ``mismatches``.
    """
    return audit_layers(sync_lake(spark, source, out))


def search_store_feed(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Sync the lake, then write the bulk requests needed to update an external search store.

    Each run appends one request to ``search_feed`` per order changed since the previous run, regardless of
    how many times it changed. A loader sends the appended batches in order, and the files within a batch
    in parallel. Returns the ``action`` taken for each order.
    """
    lake = sync_lake(spark, source, out)
    feed = AppendTable(spark, f"{lake.root}/search_feed", file_format="text")
    feed_version = feed.version()
    serving_version = lake.serving.version()
    requests = to_bulk_requests(lake.serving.changes_after(feed_version))
    if feed_version != serving_version:
        feed.append(requests.select("request"), serving_version)
    return requests.drop("request")


def _compare_layer(layer: str, actual: DataFrame, expected: DataFrame) -> DataFrame:
    signed_rows = actual.withColumn("sign", F.lit(1)).union(
        expected.withColumn("sign", F.lit(-1))
    )
    net_counts = signed_rows.groupBy(*actual.columns).agg(
        F.sum("sign").alias("balance")
    )
    mismatches = F.count_if(F.col("balance") != 0)
    return net_counts.agg(
        F.lit(layer).alias("layer"),
        F.count("*").alias("compared"),
        mismatches.alias("mismatches"),
    )
