"""Random forests and gradient-boosted trees, tuned by cross-validation.

Small datasets are trained with MLlib. It rescans the rows for every fit and finalizes every node on
one machine, so larger datasets are binned once and trained with ``spread_trees``, which selects
splits the same way.

Parameter settings share a fit only when results are unaffected: size-limited forests are all pruned
from the same shallow trees, and unreachable limits, such as ten leaves at depth 2, are ignored.
"""

from __future__ import annotations

import math
import random
import threading
from abc import abstractmethod
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.concurrency import MAX_CONCURRENT, run_concurrently
from latewing.functions.sql_text import double, quoted
from latewing.models import ensembles, tuning
from latewing.models.binning import BinnedDataset
from latewing.models.branches import MAX_DEPTH, TreeParams
from latewing.models.ensembles import (
    PrunedTrees,
    MLlibTrees,
    TreeInputs,
    Term,
    TreeModel,
)
from latewing.models.pruning import Node, prune_to_sql
from latewing.models.regressor import (
    ESTIMATE,
    FOLD,
    TARGET,
    TrainingData,
    Regressor,
    Trial,
)
from latewing.models.spread_boosting import DistributedBoosting, sample_feature_indices
from latewing.models.spread_forests import DistributedForest
from latewing.operators.scoring import r_squared
from latewing.sources.staging import StagedTable, cached, shuffles_released, stage

# Up to this row count even deep trees are small, and an MLlib model predicts without a shuffle.
_SMALL_TABLE_ROWS = 2_000

_VALUES_PER_TASK = 20_000_000
_ROWS_PER_TASK = 50_000

# Node count dominates the cost of deep trees, so deep forests are trained as parallel sub-forests.
_TREES_PER_PART = 2

# Limit unsaved sub-forests across all folds, since each stays in memory until it is saved.
_UNSAVED_PARTS_SEMAPHORE = threading.Semaphore(MAX_CONCURRENT)

# Limit concurrent fits, since each tree is held entirely in memory during training.
_TRAINING_SEMAPHORE = threading.Semaphore(MAX_CONCURRENT)

# MLlib caches a copy of the rows for each fit. This budget limits concurrent fits, since additional
# copies would evict each other from the cache without improving core utilization.
_CACHED_ROWS_PER_CORE = 1_000_000

_RESIDUAL_COLUMN = "_residual"


@dataclass(frozen=True)
class _TrainingContext:
    """Training rows with feature vectors and an optional ``held_out`` validation fold.

    Each fit acquires the ``turns`` semaphore. ``plain`` holds the same rows without vectors.
    """

    rows: DataFrame
    n_rows: int
    inputs: TreeInputs
    turns: threading.Semaphore
    plain: StagedTable
    held_out: int | None = None

    @cached_property
    def folds(self) -> list[int]:
        """The cross-validation fold IDs, or an empty list if there is only one fold."""
        folds = sorted(self.plain.rows.agg(F.collect_set(FOLD)).first()[0])
        return folds if len(folds) > 1 else []

    @cached_property
    def binned(self) -> BinnedDataset:
        return BinnedDataset.of(
            self.plain, self.inputs.features, self.inputs.slots, self.inputs.n_slots
        )

    @property
    def histogram_mb(self) -> int:
        """The histogram memory limit per task and pass. MLlib's default exhausts a small heap."""
        spark = self.rows.sparkSession
        heap_size = spark.conf.get(
            "spark.executor.memory", spark.conf.get("spark.driver.memory", "1g")
        )
        return min(
            spark._jvm.org.apache.spark.util.Utils.byteStringAsMb(heap_size) // 32, 256
        )

    def pinned(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort deterministically, since MLlib's sampling depends on row order."""
        rows_per_task = min(_ROWS_PER_TASK, _VALUES_PER_TASK / len(self.inputs))
        n_tasks = math.ceil(self.n_rows / rows_per_task)
        return rows.repartition(n_tasks, "id").sortWithinPartitions("id")

    def learnable(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(FOLD).eqNullSafe(self.held_out))

    def grow(self, estimator: Estimator, rows: DataFrame) -> Model:
        """Fit the estimator on the rows outside the held-out fold."""
        estimator.setParams(featuresCol=ensembles.CHOSEN, predictionCol=ensembles.GROWN)
        with self.turns, _TRAINING_SEMAPHORE:
            return estimator.fit(self.learnable(rows))

    def score(self, predictions: DataFrame) -> float | None:
        validation_rows = predictions.filter(F.col(FOLD) == self.held_out)
        return validation_rows.agg(r_squared(F.col(TARGET), F.col(ESTIMATE))).first()[0]


@dataclass
class TreeRegressor(Regressor):
    """Base class for forests and boosting. Each tuple lists a hyperparameter's candidate values.

    A limit of None means no limit other than ``MAX_DEPTH``.
    """

    n_trees: int = 10
    max_depth: tuple[int | None, ...] = (None,)
    max_leaves: tuple[int | None, ...] = (None,)
    seed: int = 0

    def fit(self, data: TrainingData) -> TreeModel:
        inputs = TreeInputs(data.features, data.slots, data.n_slots)
        columns = map(quoted, ["id", FOLD, TARGET, *inputs.features, *inputs.slots])
        n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
        fit_semaphore = threading.Semaphore(
            math.ceil(n_cores * _CACHED_ROWS_PER_CORE / data.n_rows)
        )
        # Truncate the lineage, which each of hundreds of fits would otherwise plan and serialize.
        staged = stage(data.rows.select(*columns))
        context = _TrainingContext(
            staged.rows, data.n_rows, inputs, fit_semaphore, staged
        )
        with cached(inputs.with_vector(context.pinned(staged.rows))) as rows:
            context = replace(context, rows=rows)
            trials = self._search(partial(self._evaluate, context))
            best = tuning.select_best_trial(trials)
            return TreeModel(
                best, tuple(trials), inputs, self._refit(context, best.setting)
            )

    def grid(self) -> tuning.ParamGrid:
        """Return the candidate values for each hyperparameter."""
        return {"max_depth": self.max_depth, "max_leaves": self.max_leaves}

    def _search(self, evaluate: tuning.EvaluateFn) -> list[Trial]:
        return tuning.search(self.grid(), evaluate)

    @abstractmethod
    def _grow(self, context: _TrainingContext, setting: dict) -> tuple[Term, ...]:
        """Train the ensemble for one parameter setting."""

    @abstractmethod
    def _family(self, setting: dict) -> Hashable:
        """Return a grouping key shared by settings that can be scored from the same fit."""

    @abstractmethod
    def _score(
        self, context: _TrainingContext, family: list[dict]
    ) -> list[float | None]:
        """Return each setting's R-squared on the held-out fold."""

    def _spread(self, setting: dict) -> type | None:
        """Return the distributed trainer class for large datasets, or None to use MLlib."""
        return None

    def _grower(self, context: _TrainingContext, setting: dict) -> type | None:
        return self._spread(setting) if context.n_rows > _SMALL_TABLE_ROWS else None

    def _refit(self, context: _TrainingContext, setting: dict) -> tuple[Term, ...]:
        if not (trainer_cls := self._grower(context, setting)):
            return self._grow(context, setting)
        with shuffles_released(context.rows.sparkSession):
            return trainer_cls(context.binned, self.n_trees, self.seed).grow(
                _build_tree_params(setting)
            )

    def _evaluate(self, context: _TrainingContext, settings: list[dict]) -> list[Trial]:
        settings_by_trainer = defaultdict(list)
        for setting in settings:
            settings_by_trainer[self._grower(context, setting)].append(setting)
        trials = self._evaluate_in_mllib(context, settings_by_trainer.pop(None, []))
        for trainer_cls, trainer_settings in settings_by_trainer.items():
            fits = list(
                product(
                    dict.fromkeys(map(_build_tree_params, trainer_settings)),
                    context.folds,
                )
            )
            with shuffles_released(context.rows.sparkSession):
                scores_by_fit = trainer_cls(
                    context.binned, self.n_trees, self.seed
                ).score(fits)
            for setting in trainer_settings:
                scores = (
                    scores_by_fit[_build_tree_params(setting), fold]
                    for fold in context.folds
                )
                trials.append(Trial(setting, tuple(s for s in scores if s is not None)))
        return sorted(trials, key=lambda trial: settings.index(trial.setting))

    def _evaluate_in_mllib(
        self, context: _TrainingContext, settings: list[dict]
    ) -> list[Trial]:
        fit_groups = defaultdict(list)
        # Schedule the deepest trees first, since they take longest to train.
        for index in sorted(
            range(len(settings)), key=lambda i: -_get_required_depth(settings[i])
        ):
            fit_groups[self._family(settings[index])].append(index)

        fits = list(product(fit_groups.values(), context.folds))
        calls = [
            partial(
                self._score,
                replace(context, held_out=fold),
                [settings[i] for i in indices],
            )
            for indices, fold in fits
        ]
        scores = [[] for _ in settings]
        for (indices, _), results in zip(
            fits, run_concurrently(context.rows.sparkSession, calls)
        ):
            for index, score in zip(indices, results, strict=True):
                if score is not None:
                    scores[index].append(score)
        return [
            Trial(setting, tuple(fold_scores))
            for setting, fold_scores in zip(settings, scores, strict=True)
        ]


@dataclass
class Forest(TreeRegressor):
    """A random forest that considers ``features_per_split`` features per split, or all if None."""

    features_per_split: tuple[int | None, ...] = (None,)

    def grid(self) -> tuning.ParamGrid:
        return {**super().grid(), "features_per_split": self.features_per_split}

    def _spread(self, setting: dict) -> type | None:
        return None if setting["features_per_split"] else DistributedForest

    def _grow(self, context: _TrainingContext, setting: dict) -> tuple[Term, ...]:
        if _has_tree_limits(setting):
            return tuple(self._cut_forests(context, [setting]))
        n_parts = math.ceil(self.n_trees / _TREES_PER_PART)
        sizes = [len(range(part, self.n_trees, n_parts)) for part in range(n_parts)]
        calls = [
            partial(self._grow_part, context, setting, *part)
            for part in enumerate(sizes)
        ]
        return tuple(run_concurrently(context.rows.sparkSession, calls))

    def _grow_part(
        self, context: _TrainingContext, setting: dict, part: int, n_trees: int
    ) -> MLlibTrees:
        with _UNSAVED_PARTS_SEMAPHORE:
            sub_forest = MLlibTrees(
                self._fit(context, setting, part, n_trees), n_trees / self.n_trees
            )
            return sub_forest.stored(context.rows.sparkSession)

    def _family(self, setting: dict) -> Hashable:
        return _has_tree_limits(setting), setting["features_per_split"]

    def _score(
        self, context: _TrainingContext, family: list[dict]
    ) -> list[float | None]:
        if not _has_tree_limits(family[0]):
            forest = self._grow(context, family[0])
            return [context.score(ensembles.sum_terms(forest, context.rows))] * len(
                family
            )
        forests = self._cut_forests(context, family)
        predictions = F.posexplode(F.array(*(F.expr(forest.sql) for forest in forests)))
        scores = (
            context.rows.filter(F.col(FOLD) == context.held_out)
            .select(TARGET, predictions.alias("setting", ESTIMATE))
            .groupBy("setting")
            .agg(r_squared(F.col(TARGET), F.col(ESTIMATE)))
        )
        return [score for _, score in sorted(scores.collect())]

    def _cut_forests(
        self, context: _TrainingContext, family: list[dict]
    ) -> list[PrunedTrees]:
        model = self._fit(
            context, max(family, key=_get_required_depth), 0, self.n_trees
        )
        roots = list(map(Node.root_of, model.trees))
        forests = (
            [prune_to_sql(r, context.inputs, *_get_tree_limits(s)) for r in roots]
            for s in family
        )
        return [PrunedTrees(tuple(trees), 1 / self.n_trees) for trees in forests]

    def _fit(
        self, context: _TrainingContext, setting: dict, part: int, n_trees: int
    ) -> Model:
        forest = RandomForestRegressor(
            labelCol=TARGET,
            numTrees=n_trees,
            maxDepth=_get_required_depth(setting),
            featureSubsetStrategy=str(setting["features_per_split"] or "all"),
            seed=random.Random(f"{self.seed} {part}").getrandbits(31),
        )
        # Feature subsets are sampled per pass, so when subsampling, the passes must not vary with
        # the available memory.
        if not setting["features_per_split"]:
            forest.setMaxMemoryInMB(context.histogram_mb)
        return context.grow(
            forest, ensembles.with_selected_features(context.rows, None)
        )


@dataclass
class Boosting(TreeRegressor):
    """Gradient-boosted trees with squared loss.

    The initial prediction is the target mean. Each tree is fitted to the residuals on a random
    ``feature_share`` of the features, pruned to the leaf limit and L1-regularized by
    ``leaf_penalty``. It is scaled by ``learning_rate`` and added before residuals are recomputed.

    Each setting requires one fit per tree and fold. For grids too large to search exhaustively,
    ``stepwise`` tunes one parameter at a time, which can miss the best combination.
    """

    learning_rate: tuple[float, ...] = (0.1,)
    feature_share: tuple[float, ...] = (1.0,)
    leaf_penalty: tuple[float, ...] = (0.0,)
    stepwise: bool = False

    def grid(self) -> tuning.ParamGrid:
        return {
            **super().grid(),
            "learning_rate": self.learning_rate,
            "feature_share": self.feature_share,
            "leaf_penalty": self.leaf_penalty,
        }

    def _search(self, evaluate: tuning.EvaluateFn) -> list[Trial]:
        return (tuning.search_in_turn if self.stepwise else tuning.search)(
            self.grid(), evaluate
        )

    def _spread(self, setting: dict) -> type | None:
        return DistributedBoosting

    def _grow(self, context: _TrainingContext, setting: dict) -> tuple[Term, ...]:
        return tuple(
            (
                term.stored(context.rows.sparkSession)
                if isinstance(term, MLlibTrees)
                else term
            )
            for term, _ in self._boost(context, setting)
        )

    def _family(self, setting: dict) -> Hashable:
        boosting_keys = ("learning_rate", "feature_share", "leaf_penalty")
        return _get_tree_limits(setting), *map(setting.get, boosting_keys)

    def _score(
        self, context: _TrainingContext, family: list[dict]
    ) -> list[float | None]:
        [(_, rows)] = deque(self._boost(context, family[0]), maxlen=1)
        return [context.score(rows)] * len(family)

    def _boost(
        self, context: _TrainingContext, setting: dict
    ) -> Iterator[tuple[Term, DataFrame]]:
        """Yield each ensemble term along with all rows and their cumulative predictions."""
        mean = context.learnable(context.rows).agg(F.avg(TARGET)).first()[0]
        term = PrunedTrees((double(mean),), 1.0)
        rows = ensembles.sum_terms((term,), context.rows)
        rng = random.Random(self.seed)
        yield term, rows
        for _ in range(self.n_trees):
            feature_indices = sample_feature_indices(
                rng, setting["feature_share"], len(context.inputs)
            )
            term = self._next_tree(context, rows, feature_indices, setting)
            rows = term.add_to(rows)
            if not _has_tree_limits(setting):
                # Truncate the lineage so later tasks are not serialized with all prior deep trees.
                rows = context.pinned(stage(rows).rows)
            yield term, rows

    def _next_tree(
        self,
        context: _TrainingContext,
        rows: DataFrame,
        feature_indices: tuple[int, ...] | None,
        setting: dict,
    ) -> Term:
        learning_rate = setting["learning_rate"]
        penalty = setting["leaf_penalty"]
        rows = ensembles.with_selected_features(rows, feature_indices)
        rows = rows.withColumn(_RESIDUAL_COLUMN, F.expr(f"{TARGET} - {ESTIMATE}"))
        estimator = DecisionTreeRegressor(
            labelCol=_RESIDUAL_COLUMN,
            leafCol=ensembles.LEAF,
            maxDepth=_get_required_depth(setting),
            maxMemoryInMB=context.histogram_mb,
            seed=self.seed,
        )
        tree = context.grow(estimator, rows)
        if _has_tree_limits(setting):
            inputs = (
                [context.inputs[index] for index in feature_indices]
                if feature_indices
                else context.inputs
            )
            pruned_sql = prune_to_sql(
                Node.root_of(tree), inputs, *_get_tree_limits(setting), penalty
            )
            return PrunedTrees((pruned_sql,), learning_rate)
        if not penalty:
            return MLlibTrees(tree, learning_rate, feature_indices)

        residual_sum = F.sum(_RESIDUAL_COLUMN)
        leaf_value = (
            F.signum(residual_sum)
            * F.greatest(F.abs(residual_sum) - penalty, F.lit(0.0))
            / F.count("*")
        )
        leaves = tree.transform(context.learnable(rows)).groupBy(ensembles.LEAF)
        return MLlibTrees(
            tree,
            learning_rate,
            feature_indices,
            stage(leaves.agg(leaf_value.alias(ensembles.GROWN))),
        )


def _get_tree_limits(setting: dict) -> tuple[int | None, int | None]:
    """Return the effective depth and leaf limits. The leaf limit is None if it has no effect."""
    max_depth = setting["max_depth"]
    max_leaves = setting["max_leaves"]
    if max_leaves is None:
        return max_depth, None
    max_depth = min(max_leaves - 1, MAX_DEPTH if max_depth is None else max_depth)
    return max_depth, max_leaves if max_leaves < 2**max_depth else None


def _build_tree_params(setting: dict) -> TreeParams:
    boosting_keys = setting.keys() & {"learning_rate", "feature_share", "leaf_penalty"}
    return TreeParams(
        *_get_tree_limits(setting), **{name: setting[name] for name in boosting_keys}
    )


def _has_tree_limits(setting: dict) -> bool:
    return _get_tree_limits(setting) != (None, None)


def _get_required_depth(setting: dict) -> int:
    max_depth, _ = _get_tree_limits(setting)
    return MAX_DEPTH if max_depth is None else max_depth
