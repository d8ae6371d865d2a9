"""Tests that the parity-sketch join finds exactly the same similar pairs as a brute-force comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import jaccard_join
from tallyard.llm.columns import BROADCAST_BYTES_CONF
from tallyard.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tallyard.llm.parity_sketches import (
    assign_bands,
    build_shingle_sets,
    build_sketch_blocks,
)
from tallyard.llm.words import RaggedArray, sizes_to_offsets
from tallyard.session import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, VOCABULARY, documents, random_text
from tests.support import (
    assert_same_rows,
    make_input_df,
    reference_connected_components,
    collect_sorted_rows,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1])] = rng.choices(
            VOCABULARY, k=rng.choice([1, 1, 2])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(1)
    base_text = random_text(rng, 150)
    shared_suffix = random_text(rng, 60)
    words = random_text(rng, 1500).split()
    corpus = [
        *EDGE_CASE_TEXTS[:-1],
        "One",
        "a b c",
        "A  b\nC",
        "a b c d",
        "É x",
        "é x",
        None,
        "",
    ]
    corpus += [apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(120)]
    corpus += [
        f"{random_text(rng, rng.randrange(40))} {shared_suffix}" for _ in range(60)
    ]
    # Prefixes of one text form a chain of similar pairs that crosses size-band boundaries.
    sizes = (*range(5, 20), 52, 67, 68, 69, 89, 196, 260, 261, 345, 772, 1028, 1369)
    corpus += [" ".join(words[:size]) for size in sizes]
    corpus += [" ".join(words[start : start + 60]) for start in range(400, 640, 6)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(width=3, percent=65, tile_shingles=3000)],
    ids=str,
)
def test_groups_and_link_counts_match_brute_force(spark, splitting, texts, similarity):
    sets = [shingles(text, similarity.width) for text in texts]
    pairs = brute_force_similar_pairs(sets, similarity.percent)
    component_ids = reference_connected_components(pairs)
    expected = [
        (i, len(s), component_ids.get(i, i), sum(i in pair for pair in pairs))
        for i, s in enumerate(sets)
    ]
    assert len(pairs) > 1000
    assert (
        collect_sorted_rows(near_duplicate_groups(documents(spark, texts), similarity))
        == expected
    )


def test_emits_each_similar_pair_of_distinct_sets_once_with_broadcast_disabled(
    spark, texts
):
    sets = [shingles(text) for text in texts]
    canonical_ids = [sets.index(s) for s in sets]
    expected = [
        (i, j)
        for i, j in brute_force_similar_pairs(sets)
        if canonical_ids[i] == i and canonical_ids[j] == j
    ]
    with configured(
        spark,
        {BROADCAST_BYTES_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        pairs_df, members_df = find_similar_pairs(
            documents(spark, texts), SimilarityConfig(tile_shingles=5000)
        )
        assert_same_rows(
            collect_sorted_rows(pairs_df),
            [
                (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
                for i, j in expected
            ],
        )
        assert collect_sorted_rows(members_df) == [
            (i, set_id) for i, set_id in enumerate(canonical_ids) if sets[i]
        ]


def test_groups_and_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    text, n_docs = random_text(Random(3), 60), 20_000
    docs_df = documents(spark, [f"{text} no{i}" for i in range(n_docs)])
    with patch.object(jaccard_join, "verified_links", lambda *_: 1 / 0):
        assert set(
            collect_sorted_rows(
                near_duplicate_groups(docs_df), "component_id", "n_links"
            )
        ) == {(0, n_docs - 1)}


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text, other_text, null_id_text = (
        random_text(Random(seed), 80) for seed in range(3)
    )
    rows = [
        (None, text),
        (7, text + " more"),
        (5, text),
        (5, text),
        (5, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(8, None), (9, ""), (9, "")]
    docs_df = make_input_df(
        spark, "documents", *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id", "text")
    assert_same_rows(
        deduplicated,
        [(5, text), (5, other_text), (None, null_id_text), (8, None), (9, "")],
    )


def test_sketch_block_difference_is_bounded_by_shingle_symmetric_difference():
    rng = Random(2)
    base_text = random_text(rng, 120)
    for n_edits in range(12):
        pair = [base_text, apply_random_edits(rng, base_text, n_edits)]
        sets = build_shingle_sets(pa.array(pair), 5)
        left, right = map(
            set,
            build_sketch_blocks(sets, assign_bands(sets.sizes(), 75))
            .to_arrow()
            .to_pylist(),
        )
        assert max(len(left - right), len(right - left)) <= len(
            shingles(pair[0]) ^ shingles(pair[1])
        )


def test_similar_sets_share_join_key_when_shingles_hash_to_one_block():
    skewed_hashes = [
        np.arange(start, start + 20, dtype=np.uint64) ** 3 << 10 for start in (1, 2)
    ]
    sets = RaggedArray(
        np.concatenate(skewed_hashes), sizes_to_offsets(np.array([20, 20]))
    )
    left, right = (
        build_sketch_blocks(sets, assign_bands(sets.sizes(), 75)).to_arrow().to_pylist()
    )
    assert set(left) & set(right)


def test_rejects_similarity_threshold_below_sketch_minimum():
    with pytest.raises(ValueError, match="60 percent"):
        SimilarityConfig(percent=50)
