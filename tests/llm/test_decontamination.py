"""Tests for detecting verbatim, partial and reparameterised benchmark items. The questions are synthetic."""

from __future__ import annotations

import re
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.llm import bit_filters
from tallyard.llm.decontamination import drop_contaminated, flag_contamination
from tallyard.llm.queries import benchmark_contamination
from tallyard.llm.templates import NUMBER, TemplateBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tests.support import make_input_df

QUESTION_TEMPLATE = "{a} walks {x} {unit} and {b} walks {y} {unit}. How much further than {c} does {d} walk in {z} days?"
ORIGINAL_PARAMS = {
    "a": "Tom",
    "b": "Ann",
    "c": "Tom",
    "d": "Ann",
    "x": "3",
    "y": "5",
    "z": "two",
    "unit": "miles",
}
ALTERED_PARAMS = {
    "a": "Priya",
    "b": "José",
    "c": "Priya",
    "d": "José",
    "x": "1,200.5",
    "y": "17",
    "z": "9",
    "unit": "km",
}
PASSAGE = random_text(Random(10), 60)


def make_benchmark_df(spark, *texts):
    return make_input_df(
        spark,
        "benchmark",
        *({"item_id": i, "text": text} for i, text in enumerate(texts)),
    )


def collect_contamination_flags(spark, texts, *items) -> list[tuple]:
    flagged = collect_sorted_by_id(
        flag_contamination(documents(spark, texts), make_benchmark_df(spark, *items))
    )
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in flagged)
    return [(row["item_ids"], row["reparameterised"]) for row in flagged]


def test_reparameterised_match_requires_consistent_substitutions(spark):
    question = QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)
    cases = {
        f"so we ask: {question} Think!": ([0], False),
        question.upper().replace(" ", "!!\n"): ([0], False),
        question.title(): ([0], False),
        QUESTION_TEMPLATE.format(**ALTERED_PARAMS): ([0], True),
        QUESTION_TEMPLATE.format(**ALTERED_PARAMS).replace(" km", "km"): ([0], True),
        QUESTION_TEMPLATE.format(
            **ALTERED_PARAMS
            | {"x": "Twenty-five", "y": "2 hundred", "z": "three hundred ten"}
        ): ([0], True),
        QUESTION_TEMPLATE.format(**ALTERED_PARAMS | {"c": "Olga", "d": "Karl"}): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format(**ALTERED_PARAMS | {"c": "José", "d": "Priya"}): (
            [],
            False,
        ),
        "Tom buys 3 apples and Ann sells 5 pears. How many does Tom have after two days?": (
            [],
            False,
        ),
    }
    assert collect_contamination_flags(spark, cases, question) == list(cases.values())


def test_merges_multiword_numbers_but_not_number_lists():
    templates = TemplateBatch.of(
        pa.array(
            [
                "hundred and one two, Forty-two or twenty",
                "",
                "one 3 million 4 twenty ten",
            ]
        )
    )
    numbers = templates.words.vocabulary.take(
        templates.words.codes.values[templates.types == NUMBER]
    )
    assert (
        "|".join(numbers.to_pylist())
        == "hundred|one|two|forty two|twenty|one|3 million|4|twenty|ten"
    )


def test_partial_match_requires_minimum_item_coverage(spark):
    words = PASSAGE.split()
    texts = [
        words[20:33],
        words[20:32],
        [*words[:9], "but", *words[9:18]],
        words[:8] * 5,
        [EDGE_CASE_TEXTS[-1], *words],
    ]
    assert [
        ids
        for ids, _ in collect_contamination_flags(spark, map(" ".join, texts), PASSAGE)
    ] == [[0], [], [0], [], [0]]


def test_handles_short_empty_numeric_and_duplicate_items(spark):
    items = [
        "what lies beyond the northern ridge",
        "yes or no",
        None,
        "",
        "1 2 3 4 5 6 7 8 9",
        PASSAGE,
        PASSAGE,
    ]
    texts = [
        "But what lies beyond the northern ridge?",
        "yes or no",
        "9 8 7 6 5 4 3 2 1",
        "1 2 3 4 5 6 7 8 9",
        PASSAGE,
    ]
    matched_ids = [
        ids
        for ids, _ in collect_contamination_flags(
            spark, [*texts, *EDGE_CASE_TEXTS], *items
        )
    ]
    assert matched_ids == [[0], [], [], [4], [5, 6], *[[]] * len(EDGE_CASE_TEXTS)]


def test_drop_contaminated_handles_saturated_filter_and_empty_benchmark(spark):
    docs_df = documents(spark, [PASSAGE, random_text(Random(11), 500), None])
    with patch.object(bit_filters, "MAX_FILTER_BITS", 64):
        assert [
            row["doc_id"]
            for row in collect_sorted_by_id(
                drop_contaminated(docs_df, make_benchmark_df(spark, PASSAGE))
            )
        ] == [1, 2]
    assert drop_contaminated(docs_df, make_benchmark_df(spark)).count() == 3


def test_sample_contamination_matches_substring_search(spark, medium_dir):
    def read_normalised_texts(table: str) -> list[str]:
        texts = pq.read_table(f"{medium_dir}/{table}.parquet")["text"].to_pylist()
        return [" ".join(re.findall(r"\w+", text.casefold())) for text in texts]

    items = read_normalised_texts("benchmark")
    expected = [
        any(item in text for item in items)
        for text in read_normalised_texts("documents")
    ]
    assert any(expected)
    assert [
        row["contaminated"]
        for row in collect_sorted_by_id(benchmark_contamination(spark, medium_dir))
    ] == expected
