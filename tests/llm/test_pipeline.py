"""End-to-end tests for the corpus pipeline. The texts and the credential are synthetic."""

from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from ticketrail.llm.bpe import resolve_tokenizer_path
from ticketrail.llm.queries import TOKENIZER


def write_corpus(spark, corpus_dir, doc_rows, benchmark_rows) -> None:
    with_conflicting_columns(
        make_dataframe(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make_dataframe(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(5)
    clean_rows = [
        (doc_id, generate_text(rng, 120, lang), lang, "web")
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ]
    benchmark_text = generate_text(rng, 20)
    long_text = make_edge_case_texts()[-1]
    short_text = generate_text(rng, 60, "bb")
    dirty_rows = [
        (10, None, None, None),
        (11, "", "aa", "web"),
        (12, "1 2 3", "aa", "web"),
        clean_rows[0],
        (13, clean_rows[1][1] + " postscript", "bb", "web"),
        (14, f"{generate_text(rng, 100)} {benchmark_text}", "aa", "web"),
        (15, f"{long_text} {benchmark_text}", "aa", "web"),
        (16, f"{short_text} password = made-up-for-test", None, None),
    ]
    write_corpus(
        spark, tmp_path, clean_rows + dirty_rows, [(1, benchmark_text), (None, None)]
    )
    tokenized_rows = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for df in stage_dfs
    )
    *_, masked_rows = stage_results = [collect_sorted_by_id(df) for df in stage_dfs]
    assert [[row.doc_id for row in rows] for rows in stage_results] == [
        [0, *range(10), 13, 14, 15, 16],
        [*range(10), 14, 15, 16],
        [*range(10), 15, 16],
        [*range(10), 15, 16],
    ]
    expected = [
        *(row[1:3] for row in clean_rows),
        (f"{long_text} .", "aa"),
        (f"{short_text} password = <SECRET>", "bb"),
    ]
    assert [(row.text, row.lang, row.n_chars) for row in masked_rows] == [
        (text, lang, len(text)) for text, lang in expected
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    assert [row.ids for row in tokenized_rows] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text, _ in expected
    ]
    assert_columns_preserved(masked_rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
