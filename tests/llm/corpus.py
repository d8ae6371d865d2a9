"""Small test corpora. All texts, names and numbers in this directory are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_input_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe öl".split()
VOCABULARY = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "...",
    "  two  spaces  ",
    "nul\x00byte and\u00a0no-break\u2003space\x1cseparator\x85next line",
    "ÀÉ İstanbul ẞ \u212aelvin 😀😀 漢字 ﬁ e\u0301 ▁marker▁▁",
    "x" * 200_000,
    " ".join(Random(0).choices(VOCABULARY, k=60_000)),
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """_key _key_ _lane _draw _before _spans _original text_key row first hash key size score label spans
    words set_id digest group kind start n count host path rule""".split()


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    """Build rows for the `documents` table with sequential IDs starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_input_df(spark, "documents", *make_document_rows(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {
            **extra_columns,
            "odd.name": F.lit(1),
            "tags": F.create_map(F.lit("a"), F.lit(1)),
        }
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries, sorted by `id_col` with nulls last."""
    return df.toArrow().sort_by(id_col).to_pylist()
