"""Apply depth limits, leaf limits and L1 leaf regularization to fitted MLlib trees.

Of these, MLlib supports only a depth limit. The highest-gain splits near the root reproduce
best-first growth, so only those few nodes are read and compiled to a SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.regression import DecisionTreeRegressionModel

from latewing.functions.sql_text import double


class Node:
    """A node of a fitted tree whose properties are loaded lazily from the JVM."""

    def __init__(self, source):
        self._source = source

    @classmethod
    def root_of(cls, tree: DecisionTreeRegressionModel) -> Node:
        return cls(tree._java_obj.rootNode())

    @cached_property
    def value(self) -> float:
        """The mean target of the node's rows."""
        return self._source.prediction()

    @cached_property
    def size(self) -> float:
        """The number of training rows in the node."""
        return self._source.impurityStats().count()

    @cached_property
    def is_leaf(self) -> bool:
        return self._description.startswith("LeafNode")

    @cached_property
    def gain(self) -> float:
        """The reduction in total squared error from the node's split."""
        return self._source.gain() * self.size

    @cached_property
    def split(self) -> tuple[int, float, Node, Node]:
        """The split as (feature index, threshold, left, right); values <= threshold go left."""
        java_split = self._source.split()
        children = Node(self._source.leftChild()), Node(self._source.rightChild())
        if "ContinuousSplit" in self._description:
            return java_split.featureIndex(), java_split.threshold(), *children
        ones_go_left = java_split.leftCategories()[0]
        return (
            java_split.featureIndex(),
            0.5,
            *(reversed(children) if ones_go_left else children),
        )

    @cached_property
    def _description(self) -> str:
        return self._source.toString()


def prune_to_sql(
    root: Node,
    inputs: Sequence[str],
    max_depth: int | None = None,
    max_leaves: int | None = None,
    penalty: float = 0,
) -> str:
    """Prune the tree and compile it to SQL over the feature expressions in ``inputs``.

    ``penalty`` is the L1 regularization on leaf values, which shrinks leaves with few rows
    towards 0.
    """
    split_nodes = _best_splits(root, max_depth, max_leaves)

    def compile_subtree(node: Node) -> str:
        if node not in split_nodes:
            shrinkage = penalty / node.size if penalty else 0.0
            return double(
                math.copysign(max(abs(node.value) - shrinkage, 0.0), node.value)
            )
        i, threshold, left, right = node.split
        return f"if({inputs[i]} <= {double(threshold)}, {compile_subtree(left)}, {compile_subtree(right)})"

    return compile_subtree(root)


def _best_splits(
    root: Node, max_depth: int | None, max_leaves: int | None
) -> set[Node]:
    """Return the nodes that best-first growth would split within the depth and leaf limits."""
    split_nodes: set[Node] = set()
    depths = {root: 0}
    while len(depths) != max_leaves:
        splittable = [
            node for node in depths if depths[node] != max_depth and not node.is_leaf
        ]
        if not splittable:
            break
        best = (
            max(splittable, key=lambda node: node.gain) if max_leaves else splittable[0]
        )
        depths |= dict.fromkeys(best.split[2:], depths.pop(best) + 1)
        split_nodes.add(best)
    return split_nodes
