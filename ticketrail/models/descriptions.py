"""Category classification and topic clustering of order descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.text import cloud_words, search_terms
from ticketrail.functions.times import instant
from ticketrail.inputs import read_order_texts
from ticketrail.models.bayes import NaiveBayes
from ticketrail.operators.enrich import RESTAURANTS
from ticketrail.operators.facets import top_k_per_group
from ticketrail.operators.joins import broadcast_if_small
from ticketrail.sources.tables import open_source
from ticketrail.storage.workspace import resolve_output_dir, materialize

# Words are hashed into this many features, which bounds the topic model's size without limiting the vocabulary.
TOPIC_FEATURES = 2**16
WORDS_PER_TOPIC = 5


def category_from_description(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    train_before: str = "2025-03-10",
) -> DataFrame:
    """Predict the category of every order outside the training set from its description, using naive Bayes.

    Trains on categorised orders created before ``train_before``. Intended for imputing the null group in the
    category counts. The model is saved under ``out`` and reloaded for prediction.
    """
    tables = open_source(spark, source)
    orders = RESTAURANTS.attach(read_order_texts(spark, source), tables)
    orders = orders.withColumn(
        "terms", F.array_distinct(search_terms(F.col("description")))
    )
    is_train = (
        F.col("category").isNotNull() & (F.col("created_at") < instant(train_before))
    ).eqNullSafe(True)
    model_dir = f"{resolve_output_dir(spark, out)}/category_model"
    NaiveBayes(spark, model_dir).fit(
        orders.filter(is_train).selectExpr("category AS label", "terms")
    )
    predictions = NaiveBayes(spark, model_dir).predict(
        orders.filter(~is_train).select("order_id", "category", "terms")
    )
    return predictions.withColumnRenamed("label", "predicted_category")


def description_topics(
    spark: SparkSession, source: str, *, topics: int = 16, seed: int = 1
) -> DataFrame:
    """Cluster descriptions into topics, and tag each order with its ``topic`` and that topic's top words.

    Descriptions are short and cover a single topic, so this uses k-means with cosine distance on TF-IDF
    vectors rather than a mixture model. Orders with no words left after stop word removal get a null topic.
    """
    orders = read_order_texts(spark, source).fillna({"description": ""})
    orders = orders.select(
        "order_id", F.array_distinct(cloud_words(F.col("description"))).alias("said")
    )
    stop_words_remover = StopWordsRemover(
        inputCol="said", outputCol="words", caseSensitive=True
    )
    orders = materialize(stop_words_remover.transform(orders).drop("said"))
    has_words = F.array_size("words") > 0
    # A small constant feature keeps cosine distance defined when all of a description's TF-IDF weights are zero.
    with_words_df = orders.filter(has_words).withColumn("constant", F.lit(0.001))
    no_words_df = orders.filter(~has_words).selectExpr(
        "order_id", "int(NULL) AS topic", "string(NULL) AS topic_words"
    )
    if with_words_df.isEmpty():
        return no_words_df

    # Aggregate orders with identical words into one weighted example.
    train_df = materialize(
        with_words_df.groupBy(F.sort_array("words").alias("words"), "constant").count()
    )
    stages = [
        HashingTF(inputCol="words", outputCol="present", numFeatures=TOPIC_FEATURES),
        IDF(inputCol="present", outputCol="weighted"),
        VectorAssembler(inputCols=["weighted", "constant"], outputCol="features"),
        KMeans(
            k=topics,
            seed=seed,
            distanceMeasure="cosine",
            solver="row",
            weightCol="count",
            predictionCol="topic",
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    topic_labels = broadcast_if_small(
        _build_topic_labels(model.transform(train_df)), topics
    )
    return (
        model.transform(with_words_df)
        .join(topic_labels, "topic")
        .select(*no_words_df.columns)
        .unionByName(no_words_df)
    )


def _build_topic_labels(clustered_df: DataFrame) -> DataFrame:
    """Label each ``topic`` with its ``topic_words``, ranked by frequency in the topic and exclusivity to it."""
    word_scores = (
        clustered_df.select("topic", F.explode("words").alias("word"), "count")
        .groupBy("topic", "word")
        .agg(F.sum("count").alias("orders"))
        .withColumn(
            "strength",
            F.expr("orders * (orders / sum(orders) OVER (PARTITION BY word))"),
        )
    )
    top_words = top_k_per_group(
        word_scores, ["topic"], [F.desc("strength"), "word"], WORDS_PER_TOPIC
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, " ").alias("topic_words")
    )
