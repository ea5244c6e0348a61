"""Sort suffixes using a mergesort with logarithmic-time comparisons.

To compare two suffixes, a binary search over their polynomial prefix hashes finds the longest common extension (LCE),
and the next symbol decides the order. The final order is verified symbol by symbol, and the sort is retried with
another base if a hash collision corrupted it, so the result is always exact.

Suffixes are stored as matrix rows, truncated to the comparison length. Symbols are positive, and 0 is padding.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np

from scholarflow.llm.batches import run_start_mask

MODULUS = (1 << 31) - 1


def sort_suffixes(
    symbols: np.ndarray, groups: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array, computed within each run of equal ``groups``.

    Each LCP value is relative to the previous entry, and is -1 for the first entry of a group.
    """
    is_group_start = run_start_mask(groups)
    for base in bases or _generate_random_bases():
        order = _mergesort(
            symbols, compute_prefix_hashes(symbols, base), is_group_start
        )
        sorted_symbols = symbols[order]
        mismatches = sorted_symbols[1:] != sorted_symbols[:-1]
        rows = np.arange(len(mismatches))
        columns = mismatches.argmax(axis=1)
        if (
            is_group_start[1:]
            | (sorted_symbols[rows, columns] <= sorted_symbols[rows + 1, columns])
        ).all():
            lcp = np.where(mismatches[rows, columns], columns, symbols.shape[1])
            return order, np.where(is_group_start, -1, np.concatenate([[0], lcp]))
    raise ArithmeticError("the hashes collided under every base")


def compute_prefix_hashes(symbols: np.ndarray, base: int) -> np.ndarray:
    """Return a matrix whose entry ``[i, k]`` is the polynomial hash of the first ``k + 1`` symbols of row ``i``."""
    powers = np.array(
        [pow(base, exponent, MODULUS) for exponent in range(symbols.shape[1])], np.int64
    )
    return (np.cumsum(symbols * powers, axis=1) % MODULUS).astype(np.int32)


def longest_common_extensions(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of the first mismatch for each pair of rows, or the last index if the rows are equal."""
    width = hashes.shape[1]
    flat_hashes = hashes.ravel()
    left, right = left * width - 1, right * width - 1
    match_length = np.zeros(len(left), np.int64)
    for bit in reversed(range(width.bit_length())):
        probe_length = np.minimum(match_length + (1 << bit), width)
        match_length = np.where(
            flat_hashes[left + probe_length] == flat_hashes[right + probe_length],
            probe_length,
            match_length,
        )
    return np.minimum(match_length, width - 1)


def _mergesort(
    symbols: np.ndarray, hashes: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once, ranking each row in the other run by binary search."""
    order = np.arange(len(symbols))
    starts = np.flatnonzero(is_group_start)
    sizes = np.diff(starts, append=len(symbols))
    group_start = np.repeat(starts, sizes)
    group_end = np.repeat(starts + sizes, sizes)
    index_in_group = order - group_start
    for level in range(int(sizes.max() - 1).bit_length()):
        run_size = 1 << level
        run = index_in_group >> level
        other_start = group_start + ((run ^ 1) << level)
        merge_indices = np.flatnonzero(other_start < group_end)
        rows = order[merge_indices]
        other_start = other_start[merge_indices]
        in_right_run = run[merge_indices] & 1
        low = other_start.copy()
        high = np.minimum(other_start + run_size, group_end[merge_indices])
        active = np.arange(len(merge_indices))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            active_rows = rows[active]
            other_rows = order[middle]
            lce = longest_common_extensions(hashes, active_rows, other_rows)
            # Break ties in favor of the left run to keep the sort stable.
            sorts_after = (
                symbols[active_rows, lce] + in_right_run[active]
                > symbols[other_rows, lce]
            )
            low[active[sorts_after]], high[active[~sorts_after]] = (
                middle[sorts_after] + 1,
                middle[~sorts_after],
            )
            active = active[low[active] < high[active]]
        order[merge_indices - in_right_run * run_size + low - other_start] = rows
    return order


def _generate_random_bases() -> Iterator[int]:
    rng = random.Random(MODULUS)
    return (rng.randrange(1 << 16, MODULUS) for _ in range(64))
