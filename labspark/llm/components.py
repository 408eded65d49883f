"""Connected components: over edges in a table, and over links found inside one task."""

from __future__ import annotations

import numpy as np

from labspark.operators.components import connected_components

__all__ = ["connected_components", "merge_labels"]


def merge_labels(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Group labels after linking items ``x[i]`` and ``y[i]``.

    ``label[i]`` is the smallest item index of i's group, before and after."""
    while True:
        a, b = label[x], label[y]
        apart = a != b
        if not apart.any():
            return label
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        root = np.arange(len(label))
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        label = root[label]
