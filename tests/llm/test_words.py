"""Test the vectorised helpers against plain Python loops."""

import numpy as np
import pytest

from wardhouse.llm.words import expand_counts


@pytest.mark.parametrize(
    "counts", [[], [0], [0, 0], [3], [0, 2, 0, 0, 1, 0], [100, 100, 100]]
)
def test_expand_counts_returns_group_indices_and_offsets(counts):
    group_indices, offsets = expand_counts(np.array(counts, np.int8))
    expected = [
        (index, offset) for index, count in enumerate(counts) for offset in range(count)
    ]
    assert list(zip(group_indices, offsets)) == expected
    assert group_indices.dtype == offsets.dtype == np.int64
