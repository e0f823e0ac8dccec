"""Queries that apply each operator to a full corpus table and return one summary row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.llm.bpe import WordCodec, resolve_tokenizer_path
from ticketrail.llm.decontamination import find_contamination
from ticketrail.llm.jaccard import find_near_duplicate_groups
from ticketrail.llm.language import fit_language_model, identify_languages
from ticketrail.llm.main_text import extract_main_text, fit_content_model
from ticketrail.llm.quality import evaluate_quality
from ticketrail.llm.secret_scan import RANDOM, SECRET_PATTERNS, scan_secrets
from ticketrail.llm.sharding import assign_shards, shard_for_key
from ticketrail.llm.url_examples import build_seed_urls
from ticketrail.llm.urls import ALLOW, BLOCK, Rule, filter_urls, fit_url_model
from ticketrail.sources.tables import FolderSource

TOKENIZER = "word_bpe_49k.json"

SITE_RULES = (
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
)


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from the ``source`` folder, repartitioning if its splits would leave half the cores idle."""
    df = spark.read.parquet(FolderSource(spark, str(source)).path(name))
    num_cores = spark.sparkContext.defaultParallelism
    # This check reads no columns and stops at the first matching row.
    upper_splits_df = df.select(F.spark_partition_id().alias("split")).filter(
        F.col("split") >= num_cores // 2
    )
    return df.repartition(num_cores) if upper_splits_df.isEmpty() else df


def document_languages(
    spark: SparkSession, source: str, *, folds: int = 5
) -> DataFrame:
    """Predict each document's language, excluding one of the ``folds`` from training and flagging it ``held_out``."""
    docs_df = read_corpus_table(spark, source, "documents")
    docs_df = docs_df.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % folds == 0
    )
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def document_shards(spark: SparkSession, source: str, *, shards: int = 8) -> DataFrame:
    """Build a manifest of each document's shard by key, for both ``shards`` and ``shards + 1`` shards."""
    content = F.coalesce("text", F.lit(""))
    manifest_df = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(manifest_df, shards)
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), shards + 1)
    )


def page_url_verdicts(
    spark: SparkSession, source: str, *, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page's URL. The model is trained on the Parquet table ``labelled_urls``, or on seed URLs."""
    weights = fit_url_model(
        spark.read.parquet(labelled_urls) if labelled_urls else build_seed_urls(spark)
    )
    verdicts_df = filter_urls(
        read_corpus_table(spark, source, "pages"), weights, SITE_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "risk")


def document_components(
    spark: SparkSession, source: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents into connected components by the similarity of their word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, source, "documents"), width=width, threshold=threshold
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate each document's secrets without exposing them. The checksum covers only pattern matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM)
    return scan_secrets(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the article."""
    pages_df = read_corpus_table(spark, source, "pages")
    extracted_df = extract_main_text(pages_df, fit_content_model(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute text statistics and flag documents that are short, repetitive or outliers for their language and source."""
    docs_df = read_corpus_table(spark, source, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def document_tokens(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document with the ``tokenizer`` file, and return checksums of both results."""
    codec = WordCodec(spark, tokenizer or resolve_tokenizer_path(TOKENIZER))
    docs_df = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return codec.encode(docs_df, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a checksum of the matched benchmark items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df.select("doc_id", "text"), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
