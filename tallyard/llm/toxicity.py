"""Toxicity scoring with two class-conditional Kneser-Ney language models.

One `kneser_ney` bigram model is trained on toxic texts and one on ordinary texts, with a shared
backoff. A text is scored by its log-likelihood ratio, normalized by its length.

The models operate on word classes (Brown et al. 1992). Words and stems become symbols if they are
associated with the toxic label. Each word maps to its best-supported symbol, so rare forms pool their
counts under their stem, and all other words share a neutral symbol. P(word | symbol) is the same in both
models and cancels out. If neutral words had their own symbols, their noise would outweigh a few toxic terms.

The symbol and bigram tables grow with the corpus and are never pruned. If they are small enough to
broadcast, texts are scored map-side without a shuffle. Otherwise, the texts' bigrams are joined to
the tables. Both paths produce the same scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.llm.bit_filters import build_bloom_filter
from tallyard.llm.columns import (
    create_literal_df,
    join_doc_results,
    sigmoid,
    text_digest,
    unique_column_name,
)
from tallyard.llm.kneser_ney import (
    BIGRAM_COLUMNS,
    BigramModels,
    PackedBigramModels,
    fit_kneser_ney,
)
from tallyard.llm.tasks import ColumnArrays, map_text_batches, apply_text_udf
from tallyard.llm.words import hash_strings, split_tokens
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
# Class names, indexed by label.
CLASSES = ("ordinary", "toxic")
STEM_LENGTHS = (3, 4, 5, 6, 7)
WORD_END_MARKER = "_"
# Fallback for words with no other symbol. Also used as the history of a text's first word.
NEUTRAL_SYMBOL = ""
# Number of standard errors by which a term's toxic share must exceed the threshold implied by `min_odds_ratio`.
CONFIDENCE_Z = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """The language `models` of both classes, with each symbol's toxic `share`, and the prior log odds of toxicity."""

    models: BigramModels
    prior_log_odds: float

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> ToxicityModel:
        """Load a model written by `save`."""
        symbols, bigrams, prior = (
            spark.read.parquet(f"{model_dir}/{name}")
            for name in ("symbols", "bigrams", "prior")
        )
        return ToxicityModel(BigramModels(symbols, bigrams), prior.first().log_odds)

    def save(self, model_dir: str) -> None:
        """Write the model to a new directory. An unsaved model is lost when its Spark application ends."""
        self.models.symbols.write.parquet(f"{model_dir}/symbols")
        self.models.bigrams.write.parquet(f"{model_dir}/bigrams")
        prior = create_literal_df(
            self.models.symbols.sparkSession, [[self.prior_log_odds]], "log_odds"
        )
        prior.write.parquet(f"{model_dir}/prior")

    def with_likelihoods(
        self, docs: DataFrame, output_col: str = "likelihoods"
    ) -> DataFrame:
        """Add the mean `ordinary` and `toxic` log-likelihoods per word of `text`. Both are 0 if it has no words."""
        if packed := self.models.packed(_symbol_priority()):
            return docs.withColumn(output_col, _inline_log_likelihoods(packed))
        temp_col = unique_column_name(docs, f"{output_col}_found")
        n = F.col("n")
        means = F.struct(
            *(
                (F.sum(n * F.log(class_name)) / F.sum(n)).alias(class_name)
                for class_name in CLASSES
            )
        )
        bigrams = self.models.with_probabilities(
            _extract_bigrams(docs, self.models.symbols)
        )
        joined = join_doc_results(
            docs,
            text_digest(),
            bigrams.groupBy("text_key").agg(means.alias(temp_col)),
            "left",
        )
        likelihoods = F.struct(
            *(
                F.zeroifnull(F.col(temp_col)[class_name]).alias(class_name)
                for class_name in CLASSES
            )
        )
        return joined.withColumn(output_col, likelihoods).drop(temp_col)

    def with_scores(
        self, docs: DataFrame, output_col: str = "score", reference_length: int = 100
    ) -> DataFrame:
        """Add the probability that `text` is toxic, with its log-likelihood ratio scaled to `reference_length` words.

        Null texts and texts without words get the prior. Texts are never truncated. The score depends
        only on the row's text, so duplicates score the same and empty input produces an empty result.
        All columns are preserved, but an existing `output_col` is overwritten.
        """
        log_likelihood_ratio = (
            F.col(output_col)["toxic"] - F.col(output_col)["ordinary"]
        )
        score = sigmoid(self.prior_log_odds + reference_length * log_likelihood_ratio)
        return self.with_likelihoods(docs, output_col).withColumn(output_col, score)


def fit_toxicity(examples: DataFrame, *, min_odds_ratio: float = 3.0) -> ToxicityModel:
    """Fit both language models on all `examples`, as returned by `get_labelled_texts`.

    Every term that multiplies the odds of toxicity by at least `min_odds_ratio` becomes a symbol.
    If either class is missing, every score is the smoothed share of toxic examples (0.5 with no examples).
    """
    count_exprs = [
        F.count_if(F.col("label") == label).alias(class_name)
        for label, class_name in enumerate(CLASSES)
    ]
    class_counts = examples.agg(*count_exprs).first()
    prior_odds = (class_counts.toxic + 1) / (class_counts.ordinary + 1)
    neutral = create_literal_df(
        examples.sparkSession, [(NEUTRAL_SYMBOL, 0.0)], "symbol", "share"
    )
    symbols = materialize(
        neutral.union(_select_toxic_terms(examples, min_odds_ratio * prior_odds))
    )
    bigram_counts = (
        _extract_bigrams(examples, symbols)
        .join(
            examples.groupBy(text_digest().alias("text_key")).agg(*count_exprs),
            "text_key",
        )
        .groupBy(*BIGRAM_COLUMNS)
        .agg(
            *(
                F.sum(F.col("n") * F.col(class_name)).alias(class_name)
                for class_name in CLASSES
            )
        )
    )
    return ToxicityModel(fit_kneser_ney(bigram_counts, symbols), math.log(prior_odds))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns. Each row is scored independently on its text."""
    score_col = unique_column_name(docs, "_score")
    return (
        model.with_scores(docs, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _symbol_priority() -> Column:
    """Return the sort key for a word's candidate symbols: toxic share descending, then symbol."""
    return F.struct(-F.col("share"), "symbol")


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's stems, shortest first, then the full word. Stems longer than the word are null."""
    words = pc.utf8_lower(vocabulary).cast(pa.string())
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return [*stems, pc.binary_join_element_wise(words, WORD_END_MARKER, "")]


def _select_toxic_terms(examples: DataFrame, min_odds: float) -> DataFrame:
    """Return each `term` whose toxic `share`, taken as the Wilson lower bound, implies odds above `min_odds`."""

    def count_terms(texts: pa.Array, labels: pa.Array) -> ColumnArrays:
        words, batches = split_tokens(texts), []
        doc_words = words.codes.distinct()
        for terms in _extract_terms(words.vocabulary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            doc_terms = doc_words.holding(
                np.asarray(encoded.indices)[doc_words.values]
            ).distinct()
            n_texts = np.bincount(doc_terms.values, minlength=len(encoded.dictionary))
            n_toxic = np.bincount(
                doc_terms.values,
                np.asarray(labels)[doc_terms.owners()],
                len(encoded.dictionary),
            )
            term_counts = pa.record_batch(
                {"term": encoded.dictionary, "n": n_texts, "toxic": n_toxic}
            )
            batches.append(term_counts.filter(n_texts > 0).drop_null())
        return pa.concat_batches(batches)

    counts = map_text_batches(
        examples, count_terms, "term string, n long, toxic long", "label"
    )
    n = F.sum("n")
    toxic = F.sum("toxic")
    z = CONFIDENCE_Z
    lower_bound = (
        toxic + z * z / 2 - z * F.sqrt(toxic * (1 - toxic / n) + z * z / 4)
    ) / (n + z * z)
    return (
        counts.groupBy("term")
        .agg(lower_bound.alias("share"))
        .where(F.col("share") > min_odds / (1 + min_odds))
    )


def _locate_symbols(docs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the position (`place`) and `symbol` of each distinct text's start and non-neutral words, with `n_words`.

    A size-limited Bloom filter of the symbols drops nearly all neutral words before the join.
    """

    def hash_terms(terms: pa.Array) -> ColumnArrays:
        return {"hash": hash_strings(terms).view(np.int64)}

    may_be_symbol = build_bloom_filter(
        map_text_batches(
            symbols.select("symbol").toDF("text"), hash_terms, "hash long"
        ),
        symbols.count(),
    )

    def find_candidates(texts: pa.Array, keys: pa.Array) -> ColumnArrays:
        words = split_tokens(texts)
        codes = words.codes
        text_indices = words.codes.owners()

        def build_batch(
            row_indices: np.ndarray, positions: np.ndarray, terms: pa.Array
        ) -> pa.RecordBatch:
            columns = [
                keys.take(row_indices),
                codes.sizes()[row_indices],
                positions,
                terms,
            ]
            return pa.record_batch(columns, ["text_key", "n_words", "place", "symbol"])

        batches = [
            build_batch(
                np.arange(len(texts)),
                np.full(len(texts), -1),
                pa.repeat(NEUTRAL_SYMBOL, len(texts)),
            )
        ]
        for terms in _extract_terms(words.vocabulary):
            encoded = terms.dictionary_encode()
            is_candidate = pa.array(
                may_be_symbol(hash_strings(encoded.dictionary))
            ).take(encoded.indices)
            hits = np.flatnonzero(words.spread(is_candidate.fill_null(False)).values)
            batches.append(
                build_batch(
                    text_indices[hits],
                    hits - codes.offsets[text_indices[hits]],
                    terms.take(codes.values[hits]),
                )
            )
        return pa.concat_batches(batches)

    schema = "text_key binary, n_words int, place int, symbol string"
    return (
        lookup_join(
            map_text_batches(
                docs, find_candidates, schema, text_digest().alias("text_key")
            ),
            symbols,
            "symbol",
            "inner",
        )
        .groupBy("text_key", "n_words", "place")
        .agg(F.min(_symbol_priority())["symbol"].alias("symbol"))
    )


def _extract_bigrams(docs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each distinct text's (`history`, `symbol`) bigrams with run length `n`. Only neutral runs exceed 1."""
    window = Window.partitionBy("text_key").orderBy("place")
    neutral = F.lit(NEUTRAL_SYMBOL)
    lookahead_cols = {
        "gap": F.coalesce(F.lead("place").over(window), "n_words") - F.col("place") - 1,
        "next": F.lead("symbol").over(window),
    }
    symbol, gap = F.col("symbol"), F.col("gap")
    transitions = [
        (symbol, neutral, F.least(gap, F.lit(1))),
        (neutral, neutral, gap - 1),
        (F.when(gap > 0, neutral).otherwise(symbol), F.col("next"), F.lit(1)),
    ]
    runs = [
        F.struct(*(expr.alias(name) for expr, name in zip(run, [*BIGRAM_COLUMNS, "n"])))
        for run in transitions
    ]
    bigrams = (
        _locate_symbols(docs, symbols)
        .withColumns(lookahead_cols)
        .select("text_key", F.inline(F.array(*runs)))
    )
    return bigrams.where(symbol.isNotNull() & (F.col("n") > 0))


def _inline_log_likelihoods(models: PackedBigramModels) -> Column:
    """Compute both per-word log-likelihoods of `text` map-side. Symbols must be indexed in `_symbol_priority` order."""
    neutral_id = models.symbols.index(NEUTRAL_SYMBOL).as_py()

    def score_batch(texts: pa.Array) -> ColumnArrays:
        words = split_tokens(texts)
        best_ids = pc.min_element_wise(
            *(
                pc.index_in(terms, models.symbols)
                for terms in _extract_terms(words.vocabulary)
            )
        )
        symbols = words.spread(best_ids.fill_null(neutral_id))
        histories = np.roll(symbols.values, 1)
        sizes = symbols.sizes()
        histories[symbols.offsets[:-1][sizes > 0]] = neutral_id
        return {
            class_name: symbols.holding(np.log(probabilities)).sums()
            / np.maximum(sizes, 1)
            for class_name, probabilities in models.probabilities(
                histories, symbols.values
            ).items()
        }

    return apply_text_udf(
        score_batch, ", ".join(f"{class_name} double" for class_name in CLASSES)
    )
