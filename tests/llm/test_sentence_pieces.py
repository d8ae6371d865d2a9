"""Tests that concatenating per-chunk token ids matches SentencePiece's encoding of the full text."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyard.llm.queries import SENTENCEPIECE_MODEL_FILE, token_digests
from tallyard.llm.sentence_pieces import (
    Tokenizer,
    build_chunk_table,
    decode_token_ids,
    encode_documents,
)
from tallyard.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(tokenizer) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=tokenizer.model)


@pytest.mark.parametrize("table_bytes", [0, 300, 10**6])
def test_encode_and_decode_match_sentencepiece_for_any_chunk_table_size(
    spark, tokenizer, library, table_bytes
):
    rng = Random(16)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        *"▁ the ing Über 123 😀 漢 <s> </s> \ufffd .".split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size % 30)) for size in range(900)),
    ]
    texts += ["", "big text " * 500_000]
    encoded = collect_sorted_by_id(
        encode_documents(
            documents(spark, texts), tokenizer, decode=True, table_bytes=table_bytes
        )
    )
    for text, row in zip(texts, encoded, strict=True):
        ids = library.encode(text or "", add_eos=True)
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids))


def test_token_digests_match_sentencepiece_on_sample_data(spark, library, small_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text, add_eos=True)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(token_digests(spark, small_dir)) == expected


def test_chunk_table_keeps_most_frequent_chunks_within_size_limit(
    spark, tokenizer, library
):
    docs = documents(spark, ["the cat the dog", "the cat the"])
    assert collect_sorted_rows(build_chunk_table(docs, tokenizer)) == [
        (f"▁{word}", library.encode(word)) for word in ("cat", "the")
    ]
    assert collect_sorted_rows(
        build_chunk_table(docs, tokenizer, max_bytes=8), "chunk"
    ) == [("▁the",)]


def test_stored_token_ids_decode_to_original_text(spark, tokenizer, library):
    rows = [
        (0, library.encode("Grüße  😀")),
        (1, None),
        (2, []),
        (3, [None, *library.encode("a b"), 2]),
    ]
    ids_df = create_local_df(spark, rows, "doc_id long, ids array<long>")
    decoded = collect_sorted_by_id(
        ids_df.withColumn("text", decode_token_ids(F.col("ids"), tokenizer))
    )
    assert [row["text"] for row in decoded] == ["Grüße  😀", "", "", "a b"]


def test_rejects_model_with_pieces_crossing_word_boundaries(tmp_path, tokenizer):
    # Deliberately corrupt the model by moving a word boundary marker into the middle of a piece.
    (tmp_path / "crossing.model").write_bytes(
        tokenizer.model.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="cross word starts"):
        Tokenizer.load("crossing.model", str(tmp_path))
