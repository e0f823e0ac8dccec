"""Naive Bayes backed by a table of counts, with no limit on vocabulary size or the number of labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators import joins
from ticketrail.operators.joins import join_small_lookup, join_aggregate, union_all
from ticketrail.parallel import repartition_for_aggregation
from ticketrail.schemas import LONG, TEXT, record
from ticketrail.storage.tables import SnapshotTable
from ticketrail.storage.workspace import materialize

# Jelinek-Mercer smoothing: P(term | label) gives this weight to the per-label frequency, the rest to the global one.
INTERPOLATION_WEIGHT = 0.9
# Weights are fixed-point integers (millionths), so summation order cannot change a prediction.
_FIXED_POINT_SCALE = 10**6
_ENTRY_SCHEMA = record(label=TEXT, prior=LONG, weight=LONG)


class NaiveBayes:
    """A naive Bayes classifier stored at ``path`` as a count of ``examples`` per ``term`` and ``label``.

    The row with a null term holds the label's total example count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.counts = SnapshotTable(
            spark, path, record(term=TEXT, label=TEXT, examples=LONG)
        )

    def fit(self, train_df: DataFrame) -> None:
        """Fit and overwrite the stored model. ``train_df`` has a ``label`` and an array of distinct ``terms``."""
        terms_with_null = F.array_append(
            F.coalesce("terms", F.array().cast("array<string>")),
            F.lit(None).cast("string"),
        )
        term_labels = train_df.select(F.explode(terms_with_null).alias("term"), "label")
        self.counts.overwrite(
            term_labels.groupBy("term", "label").agg(F.count("*").alias("examples"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return distinct rows with ``terms`` replaced by the most likely ``label``, or null if the model is empty.

        A term has the same penalty for every label it never occurred with. Only labels that share a term with a
        row therefore need scoring, plus the majority label, which outscores all the rest. Ties go to the first label
        in sort order. Rows with identical terms share a ``phrase`` ID and are scored once.
        """
        counts = self.counts.read()
        key_cols = [name for name in df.columns if name != "terms"]
        term_counts = counts.filter("term IS NOT NULL")
        label_stats = counts.groupBy("label").agg(
            F.expr(
                f"bigint({_FIXED_POINT_SCALE} * ln(sum(examples) FILTER (WHERE term IS NULL))) AS prior"
            ),
            F.expr("sum(examples) FILTER (WHERE term IS NOT NULL) AS label_total"),
        )
        term_totals = term_counts.groupBy("term").agg(
            F.sum("examples").alias("term_total")
        )
        global_frequency = (
            F.col("term_total") / term_counts.select(F.sum("examples")).scalar()
        )
        lift = F.col("examples") / F.col("label_total") / global_frequency
        weight = (
            (
                _FIXED_POINT_SCALE
                * F.log1p(lift * INTERPOLATION_WEIGHT / (1 - INTERPOLATION_WEIGHT))
            )
            .cast("long")
            .alias("weight")
        )
        counts_with_totals = join_aggregate(
            join_aggregate(term_counts, label_stats, "label"), term_totals, "term"
        )
        weights = materialize(
            counts_with_totals.select("term", "label", "prior", weight)
        )
        majority_label, majority_prior = label_stats.orderBy(
            F.desc("prior"), "label"
        ).select("label", "prior").first() or (None, 0)
        fallback = F.struct(
            F.lit(majority_label), F.lit(majority_prior), F.lit(0)
        ).cast(_ENTRY_SCHEMA)

        df = materialize(
            df.groupBy(*key_cols).agg(
                F.sort_array(F.flatten(F.collect_list("terms"))).alias("terms")
            )
        )
        phrases = materialize(
            df.select("terms")
            .distinct()
            .withColumn("phrase", F.monotonically_increasing_id())
        )
        phrase_weights = _join_term_weights(
            phrases, weights, fallback, label_stats.count()
        )
        scores = phrase_weights.groupBy("phrase", "label").agg(
            F.expr("max(prior) + sum(weight) AS score")
        )
        predictions = scores.groupBy("phrase").agg(
            F.min(F.struct(-F.col("score"), "label"))["label"].alias("label")
        )
        return df.join(
            phrases.join(materialize(predictions), "phrase"), "terms", "left"
        ).select(*key_cols, "label")


def _join_term_weights(
    phrases: DataFrame, weights: DataFrame, fallback: Column, num_labels: int
) -> DataFrame:
    """Join each ``phrase`` to its term ``weights`` and add the ``fallback``, bounding the number of scores per task.

    A common term has a weight for nearly every label. The terms with the highest fan-out, up to the broadcast
    limit, are therefore joined after repartitioning by phrase, so the output of that join is never shuffled.
    """
    fanouts = materialize(weights.groupBy("term").agg(F.count("*").alias("width")))
    is_high_fanout = F.col("width") > _find_broadcast_cutoff(fanouts)
    weight_entries = join_aggregate(weights, fanouts, "term").withColumn(
        "entry", F.struct(*_ENTRY_SCHEMA.names)
    )
    low_fanout_df = weight_entries.filter(~is_high_fanout).selectExpr(
        "term", "entry AS narrow"
    )
    high_fanout_df = weight_entries.filter(is_high_fanout).selectExpr(
        "term", "entry AS wide"
    )

    phrase_terms = phrases.select("phrase", F.explode("terms").alias("term"))
    num_phrases = phrases.count()
    num_pairs = (
        phrase_terms.groupBy("term")
        .count()
        .join(fanouts, "term")
        .selectExpr("coalesce(sum(count * width), 0)")
        .first()[0]
    )
    partial_dfs = [
        join_small_lookup(phrase_terms, low_fanout_df, "term", "left"),
        phrases.select("phrase", fallback.alias("narrow")),
    ]
    repartitioned_df = repartition_for_aggregation(
        union_all(partial_dfs),
        min(num_phrases + num_pairs, num_phrases * num_labels),
        "phrase",
    )
    entries = repartitioned_df.join(
        F.broadcast(high_fanout_df), "term", "left"
    ).selectExpr("phrase", "coalesce(wide, narrow) AS entry")
    return entries.filter("entry IS NOT NULL").select("phrase", "entry.*")


def _find_broadcast_cutoff(fanouts: DataFrame) -> int:
    """Return the smallest fan-out (``width``) such that the weights of all terms above it can be broadcast."""
    total_rows = 0
    # The collected result is small: n weights have fewer than sqrt(2n) distinct fan-outs.
    for fanout, num_terms in sorted(
        fanouts.groupBy("width").count().collect(), reverse=True
    ):
        total_rows += fanout * num_terms
        if total_rows > joins.MAX_BROADCAST_ROWS:
            return fanout
    return 0
