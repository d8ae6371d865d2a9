"""End-to-end pipeline tests, plus operator tests for empty tables, null or duplicate ids and column name collisions."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyard.llm import queries
from tallyard.llm.__main__ import QUERIES, main
from tallyard.llm.columns import create_literal_df
from tallyard.llm.decontamination import flag_contamination
from tallyard.llm.jaccard_join import near_duplicate_groups
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.pii import find_personal_data
from tallyard.llm.quality_rules import judge_quality
from tallyard.llm.sentence_pieces import Tokenizer
from tallyard.llm.sharding import assign_shards
from tallyard.llm.url_filters import filter_urls
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_document_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_input_df, collect_sorted_rows, write_tables

RANDOM = Random(18)
CLEAN_TEXTS = [random_text(RANDOM, 100) for _ in range(150)]
TOXIC_TEXTS = [
    f"{random_text(RANDOM, 40)} grumbo {random_text(RANDOM, 40)} snarkle"
    for _ in range(30)
]
BENCHMARK_ITEM = random_text(RANDOM, 25)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    injected_texts = [
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} and more",
        f"{random_text(RANDOM, 200)} {BENCHMARK_ITEM}",
        "write to jo@example.org",
        None,
    ]
    texts = [*TOXIC_TEXTS, *CLEAN_TEXTS, *injected_texts]
    labels = [
        {"doc_id": n, "toxic": int(text in TOXIC_TEXTS)}
        for n, text in enumerate(texts)
        if 3 <= n < 170
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        data_dir,
        documents=make_document_rows(texts),
        labels=labels,
        benchmark=[{"item_id": 0, "text": BENCHMARK_ITEM}],
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        documents=[],
        labels=[],
        benchmark=[],
        pages=[],
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return edge-case texts, a duplicate row and a null-id row, with columns that collide with operator columns."""
    duplicate_row = {"doc_id": 99, "text": f"{CLEAN_TEXTS[0]} a@b.cd CC BY-NC"}
    null_id_row = {"text": f"{CLEAN_TEXTS[1]} 1.2.3.4"}
    return with_conflicting_columns(
        make_input_df(
            spark,
            "documents",
            *make_document_rows(EDGE_CASE_TEXTS),
            duplicate_row,
            duplicate_row,
            null_id_row,
        )
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, corpus_dir):
    processor = SentencePieceProcessor(
        model_proto=Tokenizer.load(queries.SENTENCEPIECE_MODEL_FILE).model
    )
    result = collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert [processor.decode(row["ids"]) for row in result] == [
        *CLEAN_TEXTS,
        "write to [EMAIL]",
        "",
    ]
    assert all(row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in result)


def test_recomputes_n_chars_only_for_masked_texts(spark, corpus_dir):
    docs = documents(
        spark, ["mail a.long.address@example.org", "plain", None]
    ).withColumn("n_chars", F.lit(-1))
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, corpus_dir)
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == [
        (0, "mail [EMAIL]", 12),
        (1, "plain", -1),
        (2, None, -1),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_edge_case_rows_and_extra_columns(
    spark, corpus_dir, odd_docs, name
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, corpus_dir)
    ids = odd_docs.select("doc_id")
    assert collect_sorted_rows(result, "doc_id") == collect_sorted_rows(
        ids.distinct() if name == "near_duplicates" else ids
    )
    if name != "sentence_pieces":
        assert result.dtypes == odd_docs.dtypes
        assert set(collect_sorted_rows(result, *CONFLICTING_COLUMN_NAMES)) == {
            tuple(CONFLICTING_COLUMN_NAMES)
        }


OPERATORS = {
    "personal data": find_personal_data,
    "licences": scan_licenses,
    "contamination": lambda docs: flag_contamination(
        docs, docs.where("doc_id = 99").withColumn("item_id", F.lit(0))
    ),
    "quality rules": judge_quality,
    "shards": lambda docs: assign_shards(docs.withColumn("Shard", F.lit("x")), 3).drop(
        "slot"
    ),
    "near duplicates": near_duplicate_groups,
    "urls": lambda docs: filter_urls(
        docs.withColumns(
            {"page_id": F.col("doc_id"), "url": F.col("text"), "bad": F.lit(True)}
        ),
        create_literal_df(
            docs.sparkSession, queries.URL_RULES, "verdict", "host", "path"
        ),
    ).withColumnRenamed("page_id", "doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_and_same_result_for_duplicates(
    odd_docs, name
):
    result = collect_sorted_by_id(OPERATORS[name](odd_docs))
    assert [row["doc_id"] for row in result] == [
        *range(len(EDGE_CASE_TEXTS)),
        99,
        99,
        None,
    ]
    assert result[-3] == result[-2]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.license_mentions,
        queries.document_shards,
        queries.url_verdicts,
    ],
)
def test_native_operators_do_not_use_python_udfs(spark, small_dir, query):
    with patch.object(
        UserDefinedFunction,
        "__init__",
        side_effect=AssertionError("a Python function was shipped"),
    ):
        assert query(spark, small_dir).collect()


def test_cli_saves_result(spark, corpus_dir, out_dir):
    main(["document_shards", corpus_dir, "--shards", "3", "--save", out_dir], spark)
    assert set(collect_sorted_rows(spark.read.parquet(out_dir), "shard")) == {
        (0,),
        (1,),
        (2,),
    }
