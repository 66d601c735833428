"""Check that routines optimized for uniformly distributed hashes are exact for any input."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from postflow.llm.arrays import factorize_hashes, search_hashes, sort_hashes

UINT64_MAX = (1 << 64) - 1
UINT64_ARRAY_STRATEGY = st.lists(
    st.integers(0, 20)
    | st.integers(0, UINT64_MAX)
    | st.integers(UINT64_MAX - 20, UINT64_MAX)
).map(lambda values: np.array(values, np.uint64))


@given(UINT64_ARRAY_STRATEGY)
def test_sort_and_factorize_handle_values_differing_only_in_low_bits(values):
    sorted_values, sort_indices = sort_hashes(values)
    assert np.array_equal(sort_indices, np.argsort(values, kind="stable"))
    assert np.array_equal(sorted_values, np.sort(values))
    assert all(
        map(
            np.array_equal,
            factorize_hashes(values),
            np.unique(values, return_inverse=True),
        )
    )


@given(UINT64_ARRAY_STRATEGY.filter(len), UINT64_ARRAY_STRATEGY)
def test_search_handles_clustered_duplicate_and_extreme_values(values, extra_queries):
    sorted_values = np.sort(values)
    queries = np.append(values, extra_queries)
    assert np.array_equal(
        search_hashes(sorted_values, queries), sorted_values.searchsorted(queries)
    )


def test_search_handles_uniformly_distributed_hashes():
    hashes = np.random.default_rng(0).integers(0, UINT64_MAX, 400_000, np.uint64)
    sorted_hashes = np.sort(hashes[::2])
    assert np.array_equal(
        search_hashes(sorted_hashes, hashes), sorted_hashes.searchsorted(hashes)
    )
