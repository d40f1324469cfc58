"""Hyperparameter grid search."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from latewing.models.regressor import Trial

# Mean scores within this tolerance count as tied. Ties resolve to the earliest trial.
TIE_TOLERANCE = 1e-9

ParamGrid = Mapping[str, Sequence]
EvaluateFn = Callable[[list[dict]], list[Trial]]


def expand_param_grid(grid: ParamGrid) -> list[dict]:
    """Return every combination of parameter values in the grid."""
    return [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the earliest trial tied for the highest mean score, or the first if none is scored."""
    scored_trials = [trial for trial in trials if trial.scores]
    if not scored_trials:
        return trials[0]
    best_score = max(trial.mean_score for trial in scored_trials)
    return next(
        trial
        for trial in scored_trials
        if trial.mean_score >= best_score - TIE_TOLERANCE
    )


def search(grid: ParamGrid, evaluate: EvaluateFn) -> list[Trial]:
    """Cross-validate every setting in the grid, skipping evaluation if there is only one."""
    settings = expand_param_grid(grid)
    return [Trial(settings[0])] if len(settings) == 1 else evaluate(settings)


def search_in_turn(grid: ParamGrid, evaluate: EvaluateFn) -> list[Trial]:
    """Tune one parameter at a time (coordinate search).

    Parameters already tuned are fixed at their best value, and the rest at their middle candidate.
    """
    best_setting = {
        name: values[(len(values) - 1) // 2] for name, values in grid.items()
    }
    trials: list[Trial] = []
    for name, values in grid.items():
        evaluated = [trial.setting for trial in trials]
        candidates = [{**best_setting, name: value} for value in values]
        trials += evaluate(
            [setting for setting in candidates if setting not in evaluated]
        )
        best_setting = select_best_trial(trials).setting
    return trials
