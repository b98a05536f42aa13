"""Read the trees of a fitted Spark ML ensemble."""

from __future__ import annotations

import re

Split = tuple[int, float, "Node", "Node"]
Node = Split | float


def ensemble_trees(description: str) -> list[Node]:
    """The trees in an ensemble model's ``toDebugString``.

    A node is a leaf's value, or the tuple of a feature's number, a threshold,
    the node for values up to it and the node for larger ones.
    """
    trees = []
    for part in re.split(r"\n\s*Tree \d+[^\n]*\n", description)[1:]:
        trees.append(_read([line.strip() for line in part.splitlines() if line.strip()][::-1]))
    return trees


def _read(lines: list[str]) -> Node:
    line = lines.pop()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read(lines)
    lines.pop()
    return int(feature), float(threshold), low, _read(lines)


def paths(node: Node, above: tuple = ()) -> list[tuple[tuple[int, bool, float], ...]]:
    """The conditions (feature, whether above, threshold) that lead to each node below the root."""
    if not isinstance(node, tuple):
        return []
    feature, threshold, low, high = node
    out = []
    for larger, child in ((False, low), (True, high)):
        here = (*above, (feature, larger, threshold))
        out += [here, *paths(child, here)]
    return out
