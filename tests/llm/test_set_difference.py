"""The bound on how far two sets differ must never exceed the truth, or the join would lose links."""

import numpy as np
import pytest

from eventlens.llm.near_duplicates import _least_difference, _parity


@pytest.mark.parametrize("shared, left, right", [(0, 1, 1), (1, 0, 0), (30, 3, 4), (60, 0, 9), (500, 40, 30), (5000, 10, 900), (10, 0, 4000)])
def test_bound_is_never_above_the_difference(shared, left, right):
    members = np.random.default_rng(shared + right).integers(0, 2**63, shared + left + right, dtype=np.uint64)
    x, y = members[: shared + left], np.concatenate([members[:shared], members[shared + left :]])
    bound = _least_difference(_parity(x), _parity(y))
    assert bound <= left + right
    assert bound >= (left + right) / 4 or right > shared, "close sets of similar size must be told apart"
    assert (left + right - bound) % 2 == 0
