import tracemalloc

import numpy as np
import pandas as pd
import pytest

from typefill.learning.kernels import loss_derivatives


def test_loss_derivatives_avoid_dense_allocation_for_sparse_input():
    n_ends = 2000
    ends = np.arange(n_ends)
    resources = pd.DataFrame(
        {"axes": np.array([n, n ^ 1]), "tfs": np.array([3, 1]), "labels": np.array([7])}
        for n in ends
    )
    percentages = np.where(ends % 2, 0.2, 1.0)
    votes = pd.DataFrame(
        {"lang": "en", "axis": ends, "label": 7, "percentage": percentages}
    )
    tracemalloc.start()
    actual = loss_derivatives(resources, votes.assign(weight=1.0))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * n_ends**2 / 4

    # Scores alternate between 0.8 and 0.4; each has a derivative of +/-0.15 with respect to either log weight.
    assert actual["loss"].tolist() == pytest.approx(
        [n_ends / 2 * (0.2**2 + 0.6**2)] * n_ends
    )
    assert actual["slope"].tolist() == pytest.approx(np.where(ends % 2, 0.24, -0.24))
    assert actual["curvature"].tolist() == pytest.approx([0.09] * n_ends)
