"""Fitted additive tree ensembles: random forests and boosted trees.

Size-limited MLlib trees are small and are stored as SQL expressions. Unlimited ones remain MLlib
models on shared storage, are loaded in small batches and never pass through Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.functions.sql_text import double, quoted, sum_of
from latewing.models.regressor import ESTIMATE, FittedRegressor
from latewing.models.spread_trees import DistributedTreeEnsemble
from latewing.operators.lookup import join_lookup
from latewing.persistence import Storable, StoredModel
from latewing.sources.staging import StagedTable, stage

# Temporary input and output columns for MLlib's tree models.
VECTOR = "_vector"
CHOSEN = "_chosen"
GROWN = "_grown"
LEAF = "_leaf"

_TERMS_PER_BATCH = 3


@dataclass(frozen=True)
class TreeInputs(Storable):
    """Inputs available for splits: the named features, then the slot columns' indicators."""

    features: tuple[str, ...]
    slots: tuple[str, ...]
    n_slots: int

    def __len__(self) -> int:
        return len(self.features) + self.n_slots

    def __getitem__(self, index: int) -> str:
        """Return the SQL expression for the input at ``index``."""
        if index < len(self.features):
            return quoted(self.features[index])
        return f"if({index - len(self.features)} IN ({', '.join(map(quoted, self.slots))}), 1, 0)"

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble all inputs into the ``VECTOR`` column, sparse if there are indicators."""
        feature_array = F.expr(
            f"array({', '.join(f'double({quoted(n)})' for n in self.features)})"
        )
        if not self.slots:
            return df.withColumn(VECTOR, array_to_vector(feature_array))

        tokens = F.array_compact(
            F.array(*map(quoted, self.slots)).cast("array<string>")
        )
        vocabulary = [str(slot) for slot in range(self.n_slots)]
        encoded_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "_words", "_marks"
        ).transform(df.withColumn("_words", tokens))
        assembler = VectorAssembler(
            inputCols=[*self.features, "_marks"], outputCol=VECTOR
        )
        # Mark indicators as binary: MLlib finds the splits of continuous features from a sample of
        # rows, which would miss rare indicators.
        binary_attrs = [
            {"idx": index} for index in range(len(self.features), len(self))
        ]
        metadata = {
            "ml_attr": {"num_attrs": len(self), "attrs": {"binary": binary_attrs}}
        }
        return (
            assembler.transform(encoded_df)
            .drop("_words", "_marks")
            .withMetadata(VECTOR, metadata)
        )


@dataclass(frozen=True)
class PrunedTrees(Storable):
    """Small trees stored as SQL expressions, each scaled by ``weight``."""

    trees: tuple[str, ...]
    weight: float

    @property
    def sql(self) -> str:
        return f"{double(self.weight)} * {sum_of(list(self.trees))}"

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumn(ESTIMATE, F.expr(f"{ESTIMATE} + {self.sql}"))


@dataclass(frozen=True)
class MLlibTrees(Storable):
    """An MLlib model on the ``chosen`` inputs (all if None), with optional leaf value overrides."""

    model: RandomForestRegressionModel | DecisionTreeRegressionModel | StoredModel
    weight: float
    chosen: tuple[int, ...] | None = None
    leaf_values: StagedTable | None = None

    def stored(self, spark: SparkSession) -> MLlibTrees:
        return replace(self, model=StoredModel.of(spark, self.model))

    def add_to(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(with_selected_features(df, self.chosen))
        if self.leaf_values:
            scored_df = join_lookup(
                scored_df.drop(GROWN), self.leaf_values, on=[LEAF], take=[GROWN]
            )
        updated_df = scored_df.withColumn(
            ESTIMATE, F.col(ESTIMATE) + self.weight * F.col(GROWN)
        )
        return updated_df.drop(CHOSEN, GROWN, LEAF)


Term = PrunedTrees | MLlibTrees | DistributedTreeEnsemble


@dataclass
class TreeModel(FittedRegressor):
    """A tree ensemble whose prediction is the sum of its ``terms``."""

    inputs: TreeInputs
    terms: tuple[Term, ...]

    def estimate(self, df: DataFrame) -> DataFrame:
        if any(isinstance(term, MLlibTrees) for term in self.terms):
            df = self.inputs.with_vector(df)
        return sum_terms(self.terms, df).drop(VECTOR)


def sum_terms(terms: tuple[Term, ...], df: DataFrame) -> DataFrame:
    """Add the sum of the terms' predictions as ``ESTIMATE``. MLlib terms require ``VECTOR``.

    A query plan keeps its models in memory, so stored trees are applied in batches and each result
    is staged to release them. A streaming DataFrame cannot be staged, so it keeps them all loaded.
    """
    df = df.withColumn(ESTIMATE, F.lit(0.0))
    if df.isStreaming or not any(map(_is_stored, terms)):
        return _add_terms(map(_load_term, terms), df)
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        loaders = [
            partial(_load_term, term)
            for term in terms[start : start + _TERMS_PER_BATCH]
        ]
        df = stage(_add_terms(run_concurrently(df.sparkSession, loaders), df)).rows
    return df


def _is_stored(term: Term) -> bool:
    return isinstance(term, MLlibTrees) and isinstance(term.model, StoredModel)


def _load_term(term: Term) -> Term:
    return replace(term, model=term.model.load()) if _is_stored(term) else term


def _add_terms(terms: Iterable[Term], df: DataFrame) -> DataFrame:
    for term in terms:
        df = term.add_to(df)
    return df


def with_selected_features(df: DataFrame, indices: tuple[int, ...] | None) -> DataFrame:
    """Add the inputs at ``indices`` (all if None) as the vector column ``CHOSEN``."""
    if indices is None:
        return df.withColumn(CHOSEN, F.col(VECTOR))
    return VectorSlicer(
        inputCol=VECTOR, outputCol=CHOSEN, indices=list(indices)
    ).transform(df)
