"""Batch access to the service's tables, from a directory of Parquet copies or from its database."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail import schemas

ORDERS = "food_orders"

TABLE_SCHEMAS = {
    **schemas.DIMENSION_TABLES,
    ORDERS: schemas.ORDER_SCHEMA,
    "food_orders_prior": schemas.ORDER_SCHEMA,
    "order_messages": schemas.MESSAGE_SCHEMA,
    "dimension_messages": schemas.MESSAGE_SCHEMA,
    "order_requests": schemas.ORDER_REQUEST_SCHEMA,
    "staged_rows": schemas.STAGED_ROW_SCHEMA,
    "search_requests": schemas.SEARCH_REQUEST_SCHEMA,
}

# Maps database table names to data lake table names.
LAKE_NAMES = {"orders": ORDERS, **{name: name for name in schemas.DIMENSION_TABLES}}
_DATABASE_NAMES = {lake_name: db_name for db_name, lake_name in LAKE_NAMES.items()}

# Session settings under this prefix become JDBC connection properties, such as user and password.
JDBC_SETTINGS_PREFIX = "spark.ticketrail.jdbc."


class TableSource(Protocol):
    """Interface for reading tables by name."""

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents with its declared schema."""


@dataclass(frozen=True)
class FolderSource:
    """Reads tables stored as ``<folder>/<name>.parquet``, each a file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))


@dataclass(frozen=True)
class JdbcSource:
    """Reads database tables over parallel JDBC connections, partitioned by id range."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 7
    _cuts: dict[str, list[int]] = field(default_factory=dict, repr=False, compare=False)

    def read(self, name: str) -> DataFrame:
        table = _DATABASE_NAMES.get(name, name)
        # The ranges cover all ids for any split points, so cache those from the first read.
        if table not in self._cuts:
            self._cuts[table] = self._id_quantiles(table)
        df = self._query(table, predicates=build_id_range_predicates(self._cuts[table]))
        return df.select(
            *(F.col(c.name).cast(c.dataType).alias(c.name) for c in TABLE_SCHEMAS[name])
        )

    def _id_quantiles(self, table: str) -> list[int]:
        """Return id quantiles as split points. Ids are sparse, so equal-width ranges would be heavily skewed."""
        ((row_count,),) = self._query(
            f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).collect()
        offsets = {
            row_count * i // self.connections for i in range(1, self.connections)
        }
        nth_id_query = (
            "(SELECT id FROM {} ORDER BY id OFFSET {} ROWS FETCH FIRST 1 ROW ONLY) nth"
        )
        return [
            key
            for offset in offsets
            for (key,) in self._query(nth_id_query.format(table, offset)).collect()
        ]

    def _query(self, table: str, **partition_options) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, properties=properties, **partition_options
        )


def build_id_range_predicates(split_points: Iterable[int]) -> list[str]:
    """Build non-overlapping SQL predicates that cover all ids. Each is a range, allowing an index seek on ``id``."""
    bounds = [None, *sorted(set(split_points)), None]
    return [
        " AND ".join(
            f"id {op} {bound}"
            for op, bound in ((">=", lower), ("<", upper))
            if bound is not None
        )
        or "1 = 1"
        for lower, upper in pairwise(bounds)
    ]


def open_source(spark: SparkSession, location: str) -> TableSource:
    """Return the table source for ``location``, which is a JDBC URL or a directory."""
    location = str(location)
    if not location.startswith("jdbc:"):
        return FolderSource(spark, location)
    properties = {
        name.removeprefix(JDBC_SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_SETTINGS_PREFIX)
    }
    return JdbcSource(spark, location, properties)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from the source at ``location``."""
    return open_source(spark, location).read(name)


def read_all_messages(tables: TableSource) -> DataFrame:
    """Return the union of the messages from the order topic and the dimension topics."""
    return tables.read("order_messages").unionByName(tables.read("dimension_messages"))
