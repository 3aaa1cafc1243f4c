"""The first look at part of a set never drops a set that links with another."""

import numpy as np
import pytest

from ratewise.llm import near_copies


@pytest.mark.parametrize("size", [1, 3, 4, 7, 20, 63, 64, 150, 900])
def test_linked_sets_share_enough_of_their_first_parts(size):
    """Sets as far apart as linked ones can be; every other time they differ in the lowest hashes."""
    rng = np.random.default_rng(size)
    for trial in range(40):
        one = np.unique(rng.integers(0, 2**64, size, np.uint64))
        lost = near_copies.lacking(size)
        two = one[lost:] if trial % 2 else np.sort(rng.choice(one, size - lost, replace=False))
        assert 100 * len(two) >= near_copies.PERCENT * len(one)
        common = set(near_copies.bands(len(one))) & set(near_copies.bands(len(two)))
        assert common
        for band in common:
            for a, b in ((one, two), (two, one)):
                keys, least = near_copies.first_keys(a, band)
                assert len(np.intersect1d(keys, near_copies.first_keys(b, band)[0])) >= least
