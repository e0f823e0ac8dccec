"""Cancellation risk model for new orders."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import from_micros, instant
from ticketrail.inputs import read_order_messages
from ticketrail.models.store import save_and_reload
from ticketrail.operators.changes import deletes, deduplicate_changes, order_changes
from ticketrail.operators.joins import join_aggregate
from ticketrail.storage.workspace import resolve_output_dir, materialize

# Low-cardinality features that are available at order creation time.
FEATURE_EXPRESSIONS = {
    "hour": "hour(committed_at)",
    "weekday": "weekday(committed_at)",
    "size": "if(quantity <= 5, greatest(quantity, -1), 4 + floor(log2(quantity)))",
    "backdated": "created_at < committed_at - INTERVAL 1 MINUTE",
    "anonymous": "customer_id IS NULL",
}


def build_cancellation_features(messages: DataFrame) -> DataFrame:
    """Build features from each order's first create event, labelled by whether a delete followed within 24 hours."""
    fields = ["customer_id", "quantity", "created_at"]
    changes = deduplicate_changes(
        order_changes(messages, fields), ["order_id"], "op", "committed_at", *fields
    )
    changes = materialize(
        changes.filter("op IN ('c', 'd') AND committed_at IS NOT NULL").drop("position")
    )
    first_create = F.min(F.struct("lsn", "committed_at", *fields)).alias("first")
    creates = changes.filter("op = 'c'").groupBy("order_id").agg(first_create)
    within_24_hours = "committed_at BETWEEN first.committed_at AND first.committed_at + INTERVAL 24 HOURS"
    # Without materializing, the join would share a stage with the distinct and Spark could not split a skewed key.
    deletes_in_window = materialize(
        join_aggregate(deletes(changes), creates, "order_id")
        .filter(within_24_hours)
        .select("order_id")
    )
    cancellations = deletes_in_window.distinct().withColumn("cancelled", F.lit(True))
    feature_exprs = [
        f"string({sql}) AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()
    ]
    return (
        creates.join(cancellations, "order_id", "left")
        .selectExpr("order_id", "first.*", "coalesce(cancelled, false) AS cancelled")
        .withColumn("created_at", from_micros(F.col("created_at")))
        .selectExpr("order_id", "committed_at", "cancelled", *feature_exprs)
    )


def cancellation_risk(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    score_from: str = "2025-03-10",
) -> DataFrame:
    """Predict the probability of a delete within 24 hours for each order created on or after ``score_from``.

    The training data ends a day earlier to avoid label leakage: every outcome is known by ``score_from``.
    """
    orders = materialize(
        build_cancellation_features(read_order_messages(spark, source))
    )
    scoring_start = instant(score_from)
    # Aggregate orders with identical features into one weighted example, so fitting costs the same at any scale.
    train_df = orders.filter(
        F.col("committed_at") < scoring_start - F.expr("INTERVAL 1 DAY")
    )
    train_df = train_df.groupBy(
        *FEATURE_EXPRESSIONS, F.col("cancelled").cast("double").alias("label")
    ).count()
    # A pseudo-count of 0.5 per class keeps the fit well defined when the history lacks one or both classes.
    pseudo_counts = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURE_EXPRESSIONS), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        materialize(train_df.unionByName(pseudo_counts, allowMissingColumns=True))
    )
    model = save_and_reload(
        model, f"{resolve_output_dir(spark, out)}/cancellation_model"
    )
    predictions = model.transform(orders.filter(F.col("committed_at") >= scoring_start))
    return predictions.select(
        "order_id", "cancelled", vector_to_array("probability")[1].alias("risk")
    )
