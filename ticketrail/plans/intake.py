"""Batch ingestion and validation of order requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import MICROS_PER_SECOND, to_micros
from ticketrail.operators.ordered import (
    preceding_max,
    lead,
    previous,
    with_window_measures,
)
from ticketrail.operators.requests import (
    ACCEPTED,
    assign_ids,
    validate_order_form,
    validate_requests,
)
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import (
    LONG,
    ORDER_SCHEMA,
    ORDER_FIELDS,
    ORDER_REQUEST_SCHEMA,
    POSTED_FIELDS,
    TEXT,
    record,
)
from ticketrail.sources.tables import ORDERS, TableSource, open_source, read_table
from ticketrail.storage.keyed import KeyedTable
from ticketrail.storage.tables import AppendTable, publish_all
from ticketrail.storage.workspace import resolve_output_dir, materialize


class OrderRequestProcessor:
    """Processes each request exactly once and stores the orders and rejected requests under ``root``.

    Each batch of decisions is first written to a write-ahead ledger, which populates both output tables. If a
    run fails in between, the next one replays the same decisions, so no request is inserted twice and
    no id is assigned twice, even if the dimensions have changed since.
    """

    def __init__(self, spark: SparkSession, root: str, tables: TableSource):
        self.tables = tables
        ledger_schema = record(
            *ORDER_REQUEST_SCHEMA, *ORDER_SCHEMA[1:], status=TEXT, order_id=LONG
        )
        self.ledger = KeyedTable(
            spark, f"{root}/request_ledger", ledger_schema, ["request_id"]
        )
        self.orders = AppendTable(
            spark, f"{root}/orders", record(*ORDER_SCHEMA, request_id=LONG)
        )
        self.refused = AppendTable(
            spark,
            f"{root}/refused_requests",
            record(*ORDER_REQUEST_SCHEMA, status=TEXT),
        )
        self._mark: int | None = None

    def copy_existing_orders(self) -> None:
        """Seed the orders table from the source, unless it is already initialized."""
        self.orders.append(
            self.tables.read(ORDERS).withColumn("request_id", F.lit(None).cast(LONG)), 0
        )

    def take(self, requests: DataFrame, version: int) -> DataFrame:
        """Process the ``requests`` not handled by an earlier version and return the new orders."""
        validated = validate_requests(self._undecided(requests, version), self.tables)
        decisions = self.ledger.put(
            assign_ids(validated, self._last_id(version)), version
        )

        accepted = decisions.filter(F.col("status") == ACCEPTED).withColumnRenamed(
            "order_id", "id"
        )
        # Skip empty appends so that the latest append always contains the highest assigned id.
        if not accepted.isEmpty():
            self.orders.append(accepted, version)
        self.refused.append(decisions.filter(F.col("status") != ACCEPTED), version)
        return accepted.select(*self.orders.schema.names)

    def take_all(self, requests: DataFrame) -> None:
        """Recover any interrupted run, then process the remaining ``requests``."""
        last_version = self.ledger.version() or 0
        if last_version > (self.refused.version() or 0):
            self.take(requests, last_version)
        self.take(requests, last_version + 1)

    def _undecided(self, requests: DataFrame, version: int) -> DataFrame:
        if not self.ledger.segments(version):
            return requests
        deduped = materialize(requests.distinct())
        return deduped.join(
            self.ledger.lookup(deduped.select("request_id"), version),
            "request_id",
            "left_anti",
        )

    def _last_id(self, version: int) -> int:
        """Return the highest order id. The source may have grown, but only ids above the high-water mark are read."""
        ids = (
            self.tables.read(ORDERS)
            .select("id")
            .union(self.orders.read_last_append(version).select("id"))
        )
        new_ids = ids if self._mark is None else ids.filter(F.col("id") > self._mark)
        (self._mark,) = new_ids.agg(F.coalesce(F.max("id"), F.lit(self._mark))).first()
        return self._mark or 0


def order_intake(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Validate order requests, append accepted ones to the orders table with new ids, and return each outcome.

    ``status`` is ``accepted`` or the first rejection reason: ``malformed``, ``invalid_field``, or an
    unknown customer, restaurant or item. Ids continue from the current maximum, in arrival order. Rejected
    requests are quarantined with their body, and reruns skip requests that were already processed.
    """
    tables = open_source(spark, source)
    processor = OrderRequestProcessor(spark, resolve_output_dir(spark, out), tables)
    processor.copy_existing_orders()
    processor.take_all(repartition_if_needed(tables.read("order_requests")))
    return processor.ledger.read().select(
        "request_id", "status", "order_id", *ORDER_FIELDS
    )


def order_form_validation(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Validate requests against the order form's rules, which also reject zero and blank text.

    Returns one error row per invalid field, or a single row if the body cannot be parsed. Foreign keys are not
    checked. Valid requests are written with cast and trimmed values, invalid ones with their errors.
    """
    out = resolve_output_dir(spark, out)
    validated = materialize(
        validate_order_form(
            repartition_if_needed(read_table(spark, source, "order_requests"))
        )
    )
    is_valid = F.array_size("problems") == 0
    valid_requests = validated.filter(is_valid).select(
        "request_id", "received_at", *POSTED_FIELDS
    )
    invalid_requests = validated.filter(~is_valid).select(
        *ORDER_REQUEST_SCHEMA.names, "problems"
    )
    publish_all(out, passing_requests=valid_requests, failing_requests=invalid_requests)
    return invalid_requests.select("request_id", F.inline("problems"))


def double_submitted_requests(
    spark: SparkSession, source: str, *, gap_seconds: int = 10
) -> DataFrame:
    """Find duplicate requests sent within ``gap_seconds`` and link each to the first request in its burst.

    A double click would be inserted as two orders. A burst continues while each request arrives within
    ``gap_seconds`` of the previous one; bodies are compared as exact strings.
    """
    requests = read_table(spark, source, "order_requests").filter("body IS NOT NULL")
    submissions = requests.select(
        "body", to_micros(F.col("received_at")).alias("at"), "request_id"
    ).distinct()
    received_us = F.col("at")
    order_by = ["at", "request_id"]
    gap_us = gap_seconds * MICROS_PER_SECOND

    windowed = with_window_measures(
        submissions,
        ["body"],
        order_by,
        before=previous(received_us),
        after=lead(received_us),
    )
    windowed = windowed.withColumn(
        "repeats", (received_us - F.col("before") <= gap_us).eqNullSafe(True)
    )
    # Duplicates are rare, so limit the second window pass to requests that are part of a burst.
    bursts = windowed.filter(
        F.col("repeats") | (F.col("after") - received_us <= gap_us)
    ).drop("before", "after")
    burst_start = preceding_max(F.when(~F.col("repeats"), F.struct(*order_by)))
    return (
        with_window_measures(bursts, ["body"], order_by, first=burst_start)
        .filter("repeats")
        .selectExpr(
            "request_id",
            "first.request_id AS first_request_id",
            "at - first.at AS delay_us",
        )
    )
