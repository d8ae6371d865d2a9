"""Tests that shards are contiguous ranges of content-hash groups that minimize the maximum shard size."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from random import Random
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyard.llm import sharding
from tallyard.llm.queries import document_shards
from tallyard.llm.sharding import assign_shards, write_shards
from tallyard.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_document_rows,
    documents,
)
from tests.support import collect_sorted_rows, write_tables


def compute_optimal_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the smallest possible maximum shard size, using dynamic programming over all split points."""
    min_capacity = prefix_sums = np.cumsum([0, *sizes])
    for _ in range(n_shards - 1):
        min_capacity = np.array(
            [
                np.maximum(min_capacity[:end], total - prefix_sums[:end]).min()
                for end, total in enumerate(prefix_sums, 1)
            ]
        )
    return min_capacity[-1]


def make_variable_length_texts(count: int) -> list[str]:
    rng = Random(count)
    return [f"{i}" + "é" * int(rng.paretovariate(1.5) * 10) for i in range(count)]


CORPORA = {
    "varied": make_variable_length_texts(2500),
    "hot group": [*make_variable_length_texts(400), *["copy " * 10] * 300],
    "odd": [*EDGE_CASE_TEXTS, *make_variable_length_texts(30)],
    "few": ["a", "b", "b", "c"],
}


@pytest.mark.parametrize("name", CORPORA)
@pytest.mark.parametrize("listed_groups", [3, 1024])
def test_shards_are_contiguous_and_minimize_max_size(
    spark, tmp_path, name, listed_groups
):
    encoded_texts = [(text or "").encode() for text in CORPORA[name]]
    with patch.object(sharding, "LISTED_GROUPS", listed_groups):
        rows = collect_sorted_by_id(
            document_shards(
                spark,
                write_tables(tmp_path, documents=make_document_rows(CORPORA[name])),
            )
        )
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(text) + 1, crc32(text)) for text in encoded_texts
    ]

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for text, row in zip(encoded_texts, rows):
        group_sizes[sha256(text).hexdigest(), row["shard"]] += row["size"]
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    shards_in_hash_order = [shard for _, shard in sorted(group_sizes)]
    assert len(group_sizes) == len(
        set(encoded_texts)
    ) and shards_in_hash_order == sorted(shards_in_hash_order)
    assert max(shard_sizes.values()) == compute_optimal_capacity(
        [group_sizes[group] for group in sorted(group_sizes)], 16
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    assert len(shard_sizes) == min(16, len(group_sizes))


def test_slots_are_independent_of_partitioning(spark):
    docs = documents(spark, CORPORA["hot group"])
    with configured(spark, {"spark.sql.shuffle.partitions": "97"}):
        repartitioned_rows = collect_sorted_rows(
            assign_shards(docs.repartition(3), 4), "doc_id", "shard", "slot"
        )
    assert (
        collect_sorted_rows(assign_shards(docs, 4), "doc_id", "shard", "slot")
        == repartitioned_rows
    )


def test_write_shards_orders_rows_by_slot(spark, out_dir):
    write_shards(documents(spark, make_variable_length_texts(200)), out_dir, 3)
    shards = [
        pq.read_table(sorted(Path(out_dir, f"shard={shard}").glob("*.parquet")))
        for shard in range(3)
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sorted(
        text for shard in shards for text in shard["text"].to_pylist()
    ) == sorted(make_variable_length_texts(200))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, ["a"]), 0)
