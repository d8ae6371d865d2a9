"""SentencePiece encoding with a lookup table of distinct chunks, and decoding.

SentencePiece replaces spaces with word boundary markers. If no piece in a model has a marker after
another character, no piece crosses a word boundary, and a text's token ids are the concatenated ids
of its chunks (marker-prefixed words). Each distinct chunk is therefore encoded once, and its ids are
joined back to every occurrence.

Spark counts chunks across the corpus and encodes those that occur more than once. That lookup table
is capped by `table_bytes`, broadcast and joined map-side, so neither texts nor word positions are
shuffled. The remaining chunks are deduplicated and encoded per batch. Both paths produce the same
ids as the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyard.llm.tasks import (
    ColumnArrays,
    iter_batch_slices,
    map_text_batches,
    apply_text_udf,
)
from tallyard.llm.words import RaggedArray, TokenizedTexts, sizes_to_offsets
from tallyard.sources.scratch import materialize

WORD_BOUNDARY_MARKER = "▁"
MAX_CHUNK_TABLE_BYTES = 8 * 2**20
# When appended to a model, these protobuf fields clear its character map and disable the dummy prefix and space trimming.
NO_NORMALIZER_PROTO = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece model, serialized as bytes so that executors do not need access to the model file."""

    model: bytes

    @staticmethod
    def load(name: str, model_dir: str | None = None) -> Tokenizer:
        """Read a model from `folder`, by default `$TOKENIZER_DIR`. Refuses one whose pieces cross word starts."""
        tokenizer = Tokenizer(
            Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        pieces = tokenizer._whole.id_to_piece(
            list(range(tokenizer._whole.vocab_size()))
        )
        if WORD_BOUNDARY_MARKER not in pieces or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(
                f"the pieces of {name} can cross word starts, so its texts cannot be cut into chunks"
            )
        return tokenizer

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _whole(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model, num_threads=1)

    @cached_property
    def _marked(self) -> SentencePieceProcessor:
        """A processor for text that is already normalized and contains word boundary markers."""
        return SentencePieceProcessor(
            model_proto=self.model + NO_NORMALIZER_PROTO, num_threads=1
        )

    def chunks(self, texts: pa.Array) -> TokenizedTexts:
        """Apply the model's normalizer and split the texts before each run of word boundary markers."""
        normalized = [
            self._whole.normalize(text) for text in np.asarray(texts.cast(pa.binary()))
        ]
        buffer = b"".join(normalized)
        text_offsets = sizes_to_offsets(np.array([len(text) for text in normalized]))
        data, (first, second, third) = (
            np.frombuffer(buffer + bytes(3), np.uint8),
            WORD_BOUNDARY_MARKER.encode(),
        )
        is_boundary = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(buffer)
        )
        return TokenizedTexts.from_arrow(
            pa.ListArray.from_arrays(
                np.searchsorted(chunk_offsets, text_offsets), chunks
            )
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""
        return pa.array(
            self._marked.encode(np.asarray(chunks).tolist()), pa.list_(pa.int32())
        )

    def encode(
        self, texts: pa.Array, chunk_table: pa.Table, add_eos: bool
    ) -> pa.ListArray:
        """Return the token ids of each text, looking up its chunks in `chunk_table` and encoding any misses."""
        chunks = self.chunks(texts)
        row_indices = np.array(
            pc.index_in(chunks.vocabulary, chunk_table["chunk"]).fill_null(-1)
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(chunk_table) + np.arange(len(misses))
        cached_ids = [
            array.cast(pa.list_(pa.int32())) for array in chunk_table["ids"].chunks
        ]
        encoded_chunks = pa.concat_arrays(
            [*cached_ids, self.segment(chunks.vocabulary.take(misses))]
        )
        ids = chunks.codes.expand(
            RaggedArray.from_arrow(encoded_chunks.take(row_indices))
        )
        if add_eos:
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], self._whole.eos_id())
            ids = RaggedArray(ids_with_eos, sizes_to_offsets(ids.sizes() + 1))
        return ids.to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            [
                self._whole.decode(row.tolist()) if len(row) else ""
                for row in np.asarray(ids)
            ],
            pa.string(),
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    add_eos: bool = True,
    decode: bool = False,
    table_bytes: int = MAX_CHUNK_TABLE_BYTES,
) -> DataFrame:
    """Add an `ids` column of token ids and, if `decode` is set, a `decoded` text column in the same pass.

    A null or empty text yields only the EOS id, if enabled. All rows, including duplicates, and all
    columns are preserved, except that output columns overwrite existing ones of the same name.
    Texts are never truncated, and empty input produces an empty result.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, tokenizer, table_bytes).toArrow()
    )

    def encode_batch(texts: pa.Array) -> ColumnArrays:
        ids = tokenizer.encode(texts, broadcast_table.value, add_eos)
        return (
            {"ids": ids, "decoded": tokenizer.decode(ids)} if decode else {"ids": ids}
        )

    fields = (
        {"ids": "array<int>", "decoded": "string"} if decode else {"ids": "array<int>"}
    )
    encoded = apply_text_udf(encode_batch, ", ".join(map(" ".join, fields.items())))
    return docs.withColumns({name: encoded[name] for name in fields})


def decode_token_ids(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ids with SentencePiece. Null ids are skipped, and a null array is treated as empty."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.value_lengths()):
                yield tokenizer.decode(batch[batch_slice])

    non_null_ids = F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
    return F.arrow_udf(decode_batches, "string")(non_null_ids)


def build_chunk_table(
    docs: DataFrame, tokenizer: Tokenizer, max_bytes: int = MAX_CHUNK_TABLE_BYTES
) -> DataFrame:
    """Build a `chunk` to `ids` lookup table of the most frequent repeated chunks, up to `max_bytes` of chunk text."""

    def count_chunks(texts: pa.Array) -> ColumnArrays:
        chunks = tokenizer.chunks(texts)
        return {
            "text": chunks.vocabulary,
            "n": np.bincount(chunks.codes.values, minlength=len(chunks.vocabulary)),
        }

    counts = (
        map_text_batches(docs, count_chunks, "text string, n long")
        .groupBy("text")
        .agg(F.sum("n").alias("n"))
    )
    repeated_chunks = materialize(
        counts.where(F.col("n") > 1).select(
            "text", F.floor(4 * F.log2("n")).alias("tier")
        )
    )
    tiers = sorted(
        repeated_chunks.groupBy("tier").agg(F.sum(F.octet_length("text"))).collect(),
        reverse=True,
    )
    top_tiers = [
        tier
        for (tier, _), total in zip(tiers, accumulate(size for _, size in tiers))
        if total <= max_bytes
    ]
    return map_text_batches(
        repeated_chunks.where(F.col("tier").isin(top_tiers)),
        lambda chunks: {"chunk": chunks, "ids": tokenizer.segment(chunks)},
        "chunk string, ids array<int>",
    )
