"""DataFrame helpers that let operators pass through arbitrary input columns without name collisions."""

import pickle
import uuid
from collections.abc import Callable, Mapping

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.errors import SettingError
from ticketrail.storage.workspace import materialize

MAX_MODEL_BYTES = 256 * 2**20


def column(name: str) -> Column:
    """Return the column ``name``, quoted so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast column ``name`` to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), func)[0]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` except ``names``, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column.

    The struct is expanded with a generator so that downstream filters and projections cannot make Spark recompute it.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def pack_rows(docs: DataFrame, text: str) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``text``, to avoid collisions with intermediate columns."""
    return docs.select(
        F.struct(*map(column, docs.columns)).alias("row"), column(text).alias("text")
    )


def unpack_rows(df: DataFrame, overrides: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows`, replacing the values of those in ``overrides``."""
    original_cols = {
        name: F.col("row")[name] for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(value.alias(name) for name, value in {**original_cols, **overrides}.items())
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` made of plain values and arrays, after checking its serialized size."""
    size = len(pickle.dumps(model, pickle.HIGHEST_PROTOCOL))
    if size > MAX_MODEL_BYTES:
        raise SettingError(
            f"A model of {size:,} bytes is too large to send to every task"
        )
    return spark.sparkContext.broadcast(model)


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and release its upstream shuffle files without waiting for garbage collection."""
    materialized = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized
