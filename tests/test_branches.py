"""Tests for growing a tree branch within a task: split selection and aggregation cost."""

import numpy as np
import pytest

from latewing.models import branches


def fit_predict_branch(codes, sums, n_features, depth):
    *splits, leaves = branches.grow_branch(
        codes, sums, list(range(len(codes))), n_features, depth
    )
    values = leaves.imag / np.maximum(leaves.real, 1)
    branch = np.rec.fromarrays([*splits, values], branches.NODE)
    return branches.apply_branch(branch.tobytes(), codes)


def brute_force_fit_predict(codes, sums, n_features, depth):
    def compute_gain(left_mask):
        left = sums[left_mask].sum()
        right = sums[~left_mask].sum()
        contrast = left.imag * right.real - right.imag * left.real
        return contrast * contrast / max(left.real * right.real, 1)

    splits = [
        feature <= code for feature in codes[:n_features] for code in np.unique(feature)
    ]
    splits += [
        feature == code
        for feature in codes[n_features:]
        for code in np.unique(feature)
        if code
    ]
    best_split = max(splits, key=compute_gain)
    predictions = np.full(len(sums), sums.imag.sum() / sums.real.sum())
    if depth and compute_gain(best_split):
        for mask in (best_split, ~best_split):
            child_args = codes[:, mask], sums[mask], n_features, depth - 1
            predictions[mask] = brute_force_fit_predict(*child_args)
    return predictions


@pytest.mark.parametrize(
    "depth, indexed", [(0, 2**24), (3, 2**24), (30, 2**24), (30, 0)]
)
def test_branch_selects_best_split_at_every_node(monkeypatch, depth, indexed):
    monkeypatch.setattr(branches, "_MAX_INDEXED_CELLS", indexed)
    rng = np.random.default_rng(1)
    codes = np.array([rng.integers(0, n, 400) for n in (32, 2, 1, 5, 9)], np.uint8)
    sums = rng.integers(1, 4, 400) * (1 + 1j * rng.integers(-20, 60, 400).clip(-1))
    args = codes, sums, 4, depth
    assert fit_predict_branch(*args).tolist() == brute_force_fit_predict(*args).tolist()


def test_one_vs_rest_airport_splits_aggregate_rows_at_most_twice(monkeypatch):
    row_counts, original_add_up = [], branches._add_up
    monkeypatch.setattr(
        branches,
        "_add_up",
        lambda keys, *args: row_counts.append(len(keys))
        or original_add_up(keys, *args),
    )
    airports = (np.arange(3000) % 30 + 1).astype(np.uint8)
    assert (
        fit_predict_branch(airports[None], 1 + 1j * airports, 0, 30).tolist()
        == airports.tolist()
    )
    assert sum(row_counts) <= 2 * len(airports)


def test_branch_grown_for_query_rows_is_smaller_with_same_predictions():
    rng = np.random.default_rng(2)
    codes, query_codes = (rng.integers(0, 32, (4, n), np.uint8) for n in (2000, 50))
    sums = 1 + 1j * rng.integers(0, 100, 2000)
    serialized = []
    for restrict_to in (None, query_codes):
        *splits, leaves = branches.grow_branch(
            codes, sums, [0, 1, 2, 3], 4, 30, restrict_to
        )
        values = leaves.imag / np.maximum(leaves.real, 1)
        serialized.append(np.rec.fromarrays([*splits, values], branches.NODE).tobytes())
    full_preds, partial_preds = (
        branches.apply_branch(branch, query_codes).tolist() for branch in serialized
    )
    assert full_preds == partial_preds and len(serialized[1]) < len(serialized[0]) / 2
