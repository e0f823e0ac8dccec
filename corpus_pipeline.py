"""Five-stage pipeline that turns raw documents into token IDs.

Each stage consumes the full output of the previous stage. Its result is written to Parquet and read
back, so losing an executor recomputes at most part of one stage. All stages except the last preserve
the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.llm.bpe import WordCodec, resolve_tokenizer_path
from ticketrail.llm.decontamination import decontaminate
from ticketrail.llm.jaccard import drop_near_duplicates
from ticketrail.llm.language import fit_language_model, filter_by_language_score
from ticketrail.llm.queries import TOKENIZER, read_corpus_table
from ticketrail.llm.secret_scan import redact_secrets
from ticketrail.storage.workspace import resolve_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language. Drop documents lacking letters, a known script or a dominant language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching passages from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents. Null text stays null."""
    return _recompute_n_chars(redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, their ``decoded`` text and ``n_tokens``. Null text yields no tokens."""
    codec = WordCodec(spark, resolve_tokenizer_path(TOKENIZER))
    tokenized_df = codec.encode(docs, decoded=True).drop("packed_ids")
    return tokenized_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a new directory under ``out``."""
    output_dir = resolve_output_dir(spark, out)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
