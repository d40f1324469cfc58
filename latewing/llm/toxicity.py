"""Toxicity scoring with a classifier chain of logistic regression models (Read et al., 2011).

Categories are predicted in order, each from the text's terms and the probabilities of the preceding
categories. Downstream models are trained on out-of-fold probabilities: each comes from an upstream
model that was not trained on the document, so these features carry the same uncertainty in training
as at inference time.

Abuse is often a few words in a long text, so term features use presence rather than frequency. Long
texts also match more terms by chance, so each model includes log text length as a feature.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.sql_text import quoted
from latewing.llm import corpus, logistic, tasks
from latewing.persistence import Storable
from latewing.sources.staging import stage

_WORD_PATTERN = re.compile(r"\w+")

# Word prefixes serve as stems, so learned weights generalize to other forms of the same word.
_STEM_LENGTHS = range(4, 9)

# The length feature is nearly constant for texts with far fewer distinct words than this.
_SHORT_TEXT_WORDS = 100

_NO_FOLD = -1
_EXAMPLE_SCHEMA = "fold bigint, labels array<int>"


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training configuration for a classifier chain.

    Attributes:
        max_examples: maximum number of labelled documents to use, sampled by a hash of their id.
        n_folds: number of folds used to compute out-of-fold probabilities.
        max_terms: maximum terms per model; those most associated with its category are selected.
        min_evidence: minimum G statistic for a term; 12 is exceeded by chance once in 4,000.
        penalty: L2 strength, weighting half the squared coefficients against the summed log loss.
    """

    max_examples: int = 20_000
    n_folds: int = 4
    max_terms: int = 1000
    min_evidence: float = 12.0
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ChainLink(Storable):
    """Model for one category, with weights for terms, upstream probabilities and text length."""

    category: str
    intercept: float
    term_weights: dict[str, float]
    earlier_weights: tuple[float, ...]
    length_weight: float = 0.0


@dataclass(frozen=True)
class ClassifierChain(Storable):
    """A trained classifier chain that can be saved with ``latewing.persistence``."""

    links: tuple[ChainLink, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``p_<category>`` probability column per category.

        The full text is scored; null or empty text has no terms. Rows are scored independently, so
        duplicates and null ids are preserved. Other columns are ignored.
        """
        vocabulary = {term for link in self.links for term in link.term_weights}
        weights = {
            t: np.array([k.term_weights.get(t, 0.0) for k in self.links])
            for t in vocabulary
        }
        match_terms = _build_term_matcher(vocabulary)
        length_weights = np.array([link.length_weight for link in self.links])

        @F.arrow_udf("array<double>")
        def sum_weights(texts: pa.Array) -> pa.Array:
            word_sets = (_words(text.as_py()) for text in texts)
            sums = [
                sum(
                    map(weights.get, match_terms(w)),
                    length_weights * _length_feature(w),
                )
                for w in word_sets
            ]
            return pa.array(sums, pa.list_(pa.float64()))

        tasks.ship_library(docs.sparkSession)
        scored = docs.select(
            "doc_id", sum_weights(corpus.text_or_empty()).alias("sums")
        )
        upstream_probs = []
        for index, link in enumerate(self.links):
            weighted_probs = (
                p * weight
                for p, weight in zip(upstream_probs, link.earlier_weights, strict=True)
            )
            margin = sum(weighted_probs, F.col("sums")[index] + link.intercept)
            scored = scored.withColumn(f"p_{link.category}", 1 / (1 + F.exp(-margin)))
            upstream_probs.append(F.col(quoted(f"p_{link.category}")))
        return scored.drop("sums")


def terms(words: set[str]) -> set[str]:
    """Return the given lowercase words plus their stems, which are suffixed with an asterisk."""
    return words.union(
        *({w[:n] + "*" for w in words if len(w) >= n} for n in _STEM_LENGTHS)
    )


def _words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


def _length_feature(words: set[str]) -> float:
    return math.log2(1 + len(words) / _SHORT_TEXT_WORDS)


def _build_term_matcher(vocabulary: Iterable[str]) -> Callable[[set[str]], list[str]]:
    """Build a function that finds vocabulary terms in a word set; a prefix check skips most words."""
    term_set = set(vocabulary)
    prefix_len = _STEM_LENGTHS[0]
    prefixes = {term[:prefix_len] for term in term_set}
    return lambda words: sorted(
        term_set & terms({w for w in words if w[:prefix_len] in prefixes})
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Train on the documents in ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Sampling and term selection run in Spark. The models are then fitted on the driver, using at
    most ``max_examples`` rows that record which selected terms each document contains.

    A null label excludes the document from that category only, and duplicate labels resolve to the
    maximum. Rows with a null id are dropped, and documents are deduplicated by id. A category with
    no labels gets a probability of 0.5.
    """
    if config.n_folds < 2:
        raise ValueError("Out-of-fold probabilities need at least two folds.")
    examples = _sample_examples(docs, labels, categories, config)
    vocabularies = _select_terms(examples, len(categories), config)
    sample = _Sample(
        examples, sorted(set().union(*vocabularies.values())), len(categories)
    )

    links, upstream_probs = [], []
    for index, category in enumerate(categories):
        labels = sample.labels[:, index]
        oof_probs = np.zeros(len(sample.folds))
        for fold in (_NO_FOLD, *range(config.n_folds)):
            vocabulary = vocabularies.get((index, fold), [])
            is_held_out = sample.folds == fold
            x = sample.features(vocabulary, upstream_probs)
            weights = logistic.fit(
                x, labels == 1, (labels >= 0) & ~is_held_out, config.penalty
            )
            oof_probs[is_held_out] = logistic.sigmoid(x.times(weights))[is_held_out]
            if fold == _NO_FOLD:
                *upstream_weights, length_weight, intercept = weights[
                    len(vocabulary) :
                ].tolist()
                intercept -= length_weight * sample.mean_length
                term_weights = dict(zip(vocabulary, weights.tolist()))
                links.append(
                    ChainLink(
                        category,
                        intercept,
                        term_weights,
                        tuple(upstream_weights),
                        length_weight,
                    )
                )
        upstream_probs.append(oof_probs)
    return ClassifierChain(tuple(links))


class _Sample:
    """In-memory training examples: ``folds``, ``labels`` (-1 if missing), lengths and terms."""

    def __init__(self, examples: DataFrame, vocabulary: list[str], n_categories: int):
        term_to_id = {term: i for i, term in enumerate(vocabulary)}
        match_terms = _build_term_matcher(vocabulary)

        def encode_terms(batch: pa.RecordBatch) -> dict:
            term_ids, lengths = [], []
            for words in map(_words, batch["text"].to_pylist()):
                term_ids.append([term_to_id[term] for term in match_terms(words)])
                lengths.append(_length_feature(words))
            return {
                **_with_terms(batch, pa.array(term_ids, pa.list_(pa.int32()))),
                "length": lengths,
            }

        schema = f"{_EXAMPLE_SCHEMA}, terms array<int>, length double"
        table = tasks.map_texts(examples, encode_terms, schema).toArrow()
        folds, labels, doc_terms, lengths = (
            column.combine_chunks() for column in table.columns
        )
        # Center the length feature so it cannot act as an intercept when all lengths are equal.
        self.mean_length = pc.mean(lengths).as_py() or 0.0
        self._lengths = lengths.to_numpy() - self.mean_length
        self.folds = folds.to_numpy()
        self.labels = (
            labels.flatten().fill_null(-1).to_numpy().reshape(-1, n_categories)
        )
        self._numbers = term_to_id
        self._rows = pc.list_parent_indices(doc_terms).to_numpy()
        self._terms = doc_terms.flatten().to_numpy()

    def features(
        self, vocabulary: list[str], upstream_probs: list[np.ndarray]
    ) -> logistic.SparseRows:
        """Build a sparse feature matrix of terms, upstream probabilities, length and intercept."""
        term_to_column = np.full(len(self._numbers), -1)
        term_to_column[[self._numbers[term] for term in vocabulary]] = range(
            len(vocabulary)
        )
        n = len(self.folds)
        columns = term_to_column[self._terms]
        present = np.flatnonzero(columns >= 0)
        entries = [(self._rows[present], columns[present], np.ones(len(present)))]
        for column, values in enumerate(
            [*upstream_probs, self._lengths, np.ones(n)], len(vocabulary)
        ):
            entries.append((np.arange(n), np.full(n, column), values))
        shape = n, len(vocabulary) + len(upstream_probs) + 2
        return logistic.SparseRows(*map(np.concatenate, zip(*entries)), shape)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig,
) -> DataFrame:
    """Sample labelled documents and return their ``fold``, ``labels`` and ``text``."""
    id_hash = F.xxhash64("doc_id", F.lit(config.seed))
    label_aggs = [
        F.max((F.col(quoted(name)).cast("int") > 0).cast("int")) for name in categories
    ]
    texts = corpus.deduplicate_by_key(docs).select(
        "doc_id", corpus.text_or_empty().alias("text")
    )
    sample = stage(
        labels.groupBy("doc_id")
        .agg(F.array(*label_aggs).alias("labels"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(config.max_examples)
    ).rows

    # The broadcast holds at most ``max_examples`` ids with their labels.
    labelled = texts.join(F.broadcast(sample), "doc_id")
    examples = labelled.select(
        F.pmod(id_hash, F.lit(config.n_folds)).alias("fold"), "labels", "text"
    )
    return stage(examples).rows


def _extract_terms(batch: pa.RecordBatch) -> dict:
    term_sets = (terms(_words(text)) for text in batch["text"].to_pylist())
    term_lists = [
        pa.array([doc_terms], pa.list_(pa.string())) for doc_terms in term_sets
    ]
    return _with_terms(batch, pa.concat_arrays(term_lists))


def _with_terms(batch: pa.RecordBatch, term_lists: pa.Array) -> dict:
    return {"fold": batch["fold"], "labels": batch["labels"], "terms": term_lists}


def _select_terms(
    examples: DataFrame, n_categories: int, config: ChainTrainingConfig
) -> dict[tuple[int, int], list[str]]:
    """Select terms for each (category, held-out fold), excluding that fold to avoid leakage."""
    models = [
        (c, k) for c in range(n_categories) for k in (_NO_FOLD, *range(config.n_folds))
    ]
    count_exprs = [
        F.expr(f"count_if(labels[{c}] = {label} AND fold <> {k}) AS n_{i}_{label}")
        for i, (c, k) in enumerate(models)
        for label in (1, 0)
    ]
    totals = examples.agg(*count_exprs).first()
    stack_args = ", ".join(
        f"{c}, {k}, n_{i}_1, n_{i}_0, {totals[2 * i]}L, {totals[2 * i + 1]}L"
        for i, (c, k) in enumerate(models)
    )
    count_cols = ("a", "b", "n_positive", "n_negative")
    a, b, n_positive, n_negative = map(F.col, count_cols)
    g_statistic = 2 * (
        _log_likelihood(a, b)
        + _log_likelihood(n_positive - a, n_negative - b)
        - _log_likelihood(n_positive, n_negative)
    )
    rank_window = Window.partitionBy("category", "fold").orderBy(
        g_statistic.desc(), "term"
    )
    selected_terms = (
        tasks.map_texts(
            examples, _extract_terms, f"{_EXAMPLE_SCHEMA}, terms array<string>"
        )
        .select("labels", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .selectExpr("term", f"stack({len(models)}, {stack_args})")
        .toDF("term", "category", "fold", *count_cols)
        .filter(
            (a * n_negative > b * n_positive) & (g_statistic >= config.min_evidence)
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= config.max_terms)
        .groupBy("category", "fold")
        .agg(F.sort_array(F.collect_list("term")))
    )
    return {
        (category, fold): vocabulary
        for category, fold, vocabulary in selected_terms.collect()
    }


def _log_likelihood(n_positive: Column, n_negative: Column) -> Column:
    """Return the log-likelihood of the class counts under their observed proportions."""
    parts = (
        n * F.log(F.try_divide(n, n_positive + n_negative))
        for n in (n_positive, n_negative)
    )
    return sum(map(F.zeroifnull, parts))
