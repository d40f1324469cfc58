"""Distributed random forests. Trees for all parameter sets and folds share scans."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.models import spread_trees
from latewing.models.binning import BinnedDataset
from latewing.models.branches import ESTIMATES, TreeParams, SampleSpec
from latewing.models.ensembles import Term
from latewing.models.regressor import FOLD, TARGET
from latewing.models.spread_boosting import FitSpec
from latewing.models.spread_trees import (
    DistributedTreeEnsemble,
    pack_estimates,
    unpack_estimates,
)
from latewing.operators.scoring import r_squared


@dataclass(frozen=True)
class DistributedForest:
    """Trains and evaluates the trees of a ``Forest`` without feature subsampling."""

    table: BinnedDataset
    n_trees: int
    seed: int

    def grow(self, params: TreeParams) -> tuple[Term, ...]:
        """Train one forest on all rows with the given hyperparameters."""
        trees = spread_trees.grow(self.table, self._plan([(params, None)]))
        return (replace(trees, divisor=self.n_trees),)

    def score(self, specs: Sequence[FitSpec]) -> dict[FitSpec, float | None]:
        """Return each fit's R-squared on its held-out fold."""
        spark = self.table.rows.sparkSession
        folds = sorted({fold for _, fold in specs})
        trees = spread_trees.grow_top_trees(self.table, self._plan(specs))
        tasks = [partial(self._score_fold, trees, specs, fold) for fold in folds]
        return dict(chain(*run_concurrently(spark, tasks)))

    def _plan(self, specs: Sequence[FitSpec]) -> list[tuple[SampleSpec, TreeParams]]:
        rng = random.Random(self.seed)
        bag_seeds = [rng.getrandbits(63) | 1 for _ in range(self.n_trees)]
        return [
            (SampleSpec(fold, seed), params)
            for params, fold in specs
            for seed in bag_seeds
        ]

    def _score_fold(
        self, trees: DistributedTreeEnsemble, specs: Sequence[FitSpec], fold: int
    ) -> list[tuple[FitSpec, float | None]]:
        spec_ids = [
            i for i, (_, holdout_fold) in enumerate(specs) if holdout_fold == fold
        ]
        top_trees = tuple(
            tree for tree in trees.crowns if tree.number // self.n_trees in spec_ids
        )
        positions = [spec_ids.index(tree.number // self.n_trees) for tree in top_trees]
        holdout_df = self.table.rows.filter(F.col(FOLD) == fold)
        leaf_preds = spread_trees.predict_branch_leaves(
            self.table, self._plan(specs), top_trees, positions, holdout_df
        )
        totals_df = replace(trees, crowns=top_trees).add_each(
            holdout_df.withColumn(ESTIMATES, pack_estimates([0] * len(spec_ids))),
            positions,
            leaf_preds,
        )
        scores_df = (
            totals_df.select(
                TARGET, F.posexplode(unpack_estimates()).alias("place", "total")
            )
            .groupBy("place")
            .agg(r_squared(F.col(TARGET), F.col("total") / self.n_trees))
        )
        return [
            (specs[spec_ids[position]], score)
            for position, score in scores_df.collect()
        ]
