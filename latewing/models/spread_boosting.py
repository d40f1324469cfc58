"""Distributed boosting. Ensembles for all parameter sets and folds train together and share scans."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.concurrency import run_concurrently
from latewing.functions.sql_text import double
from latewing.models import spread_trees
from latewing.models.binning import BinnedDataset
from latewing.models.branches import ESTIMATES, TreeParams, SampleSpec
from latewing.models.ensembles import PrunedTrees, Term
from latewing.models.regressor import ESTIMATE, FOLD, TARGET
from latewing.models.spread_trees import (
    DistributedTreeEnsemble,
    pack_estimates,
    unpack_estimates,
)
from latewing.operators.scoring import r_squared
from latewing.sources import storage
from latewing.sources.staging import stage

# Maximum number of ensembles trained per batch. Every row stores one prediction per ensemble.
_SERIES_PER_BATCH = 40

# A parameter set and the fold held out from training.
FitSpec = tuple[TreeParams, int | None]


def sample_feature_indices(
    rng: random.Random, fraction: float, width: int
) -> tuple[int, ...] | None:
    """Sample a fraction of the ``width`` feature indices, returning None if all are selected."""
    indices = tuple(sorted(rng.sample(range(width), max(1, round(fraction * width)))))
    return indices if len(indices) < width else None


@dataclass(frozen=True)
class DistributedBoosting:
    """Trains and scores the tree ensembles of a ``Boosting`` regressor."""

    table: BinnedDataset
    n_trees: int
    seed: int

    def grow(self, params: TreeParams) -> tuple[Term, ...]:
        """Train an ensemble on all rows with the given parameters."""
        [base_prediction], trees, _ = self._boost([(params, None)], keep_trees=True)
        return PrunedTrees((double(base_prediction),), 1.0), trees

    def score(self, fits: Sequence[FitSpec]) -> dict[FitSpec, float | None]:
        """Return each fit's R-squared on its held-out fold.

        Fits with no depth limit shuffle the rows, so they are batched separately.
        """
        depth_groups = (
            [fit for fit in fits if (fit[0].max_depth is None) == unbounded]
            for unbounded in (1, 0)
        )
        calls = [
            partial(self._score_together, group[offset : offset + _SERIES_PER_BATCH])
            for group in depth_groups
            for offset in range(0, len(group), _SERIES_PER_BATCH)
        ]
        return dict(chain(*run_concurrently(self.table.rows.sparkSession, calls)))

    def _score_together(
        self, fits: list[FitSpec]
    ) -> list[tuple[FitSpec, float | None]]:
        with storage.short_lived_scratch(self.table.rows.sparkSession):
            *_, predictions_df = self._boost(fits, keep_trees=False)
            scores = (
                predictions_df.select(
                    FOLD,
                    TARGET,
                    F.posexplode(unpack_estimates()).alias("fit", ESTIMATE),
                )
                .filter(F.col(FOLD) == F.lit([fold for _, fold in fits])[F.col("fit")])
                .groupBy("fit")
                .agg(r_squared(F.col(TARGET), F.col(ESTIMATE)))
            )
            return [(fits[fit_index], score) for fit_index, score in scores.collect()]

    def _boost(
        self, fits: list[FitSpec], keep_trees: bool
    ) -> tuple[list[float], DistributedTreeEnsemble, DataFrame]:
        """Train the fits and return their base predictions, any retained trees and per-row predictions."""
        table, binning = self.table, self.table.binning
        train_masks = [~F.col(FOLD).eqNullSafe(fold) for _, fold in fits]
        means = table.rows.agg(
            *(F.avg(F.when(mask, F.col(TARGET))) for mask in train_masks)
        ).first()
        base_predictions = [
            math.trunc(mean / table.grain) * table.grain for mean in means
        ]
        predictions_df = table.rows.withColumn(
            ESTIMATES, pack_estimates(base_predictions)
        )

        rngs = [random.Random(self.seed) for _ in fits]
        fit_indices = range(len(fits))
        n_features = len(binning.features) + binning.n_slots
        top_trees = ()
        branches = ()
        for iteration in range(self.n_trees):
            tree_specs = []
            for fit_index, (params, fold) in enumerate(fits):
                feature_indices = sample_feature_indices(
                    rngs[fit_index], params.feature_share, n_features
                )
                tree_specs.append(
                    (
                        SampleSpec(fold, estimate=fit_index, inputs=feature_indices),
                        params,
                    )
                )
            table = replace(
                table, rows=stage(predictions_df).rows if iteration else predictions_df
            )
            if keep_trees:
                trees = spread_trees.grow(table, tree_specs, len(top_trees))
                branch_leaves = None
                top_trees = top_trees + trees.crowns
                branches = branches + trees.branches
            else:
                trees = spread_trees.grow_top_trees(table, tree_specs)
                branch_leaves = spread_trees.predict_branch_leaves(
                    table, tree_specs, trees.crowns, fit_indices, table.rows
                )
            predictions_df = trees.add_each(table.rows, fit_indices, branch_leaves)
        return (
            base_predictions,
            DistributedTreeEnsemble(binning, top_trees, branches),
            predictions_df,
        )
