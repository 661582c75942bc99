"""Bin completion (Korf, "A new algorithm for optimal bin packing", 2002) for a single pool of item lengths.

Items of equal length are interchangeable, so the search works on a ``histogram`` of counts indexed by length. Sets
of lengths and of subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

Bin = tuple[int, ...]

# An item that leaves at most this fraction of a bin empty is tried before multi-item exact fits.
NEAR_FIT_TOLERANCE = 1 / 64


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_bitset = 0
    for length in sorted(lengths, reverse=True):
        residual, bin_items = capacity, ()
        if feasible := residual_bitset >> length:
            residual = length + (feasible & -feasible).bit_length() - 1
            bin_items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        bins_by_residual[residual - length].append((*bin_items, length))
        residual_bitset |= 1 << (residual - length)
    return [bin_items for bins in bins_by_residual.values() for bin_items in bins]


def waste_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on waste: the space left by items over half a bin that smaller items can't fill."""
    half = len(histogram) // 2
    return int(
        (np.arange(half) * (histogram[::-1][:half] - histogram[:half])).cumsum().max()
    )


def _heuristic_completion(available: np.ndarray, tolerance: int) -> Bin | None:
    """Pick a near-fit item (plus a filler, if any) or else the most balanced exact pair. Both conserve short items."""
    residual = len(available) - 1
    lengths = available.nonzero()[0]
    if len(lengths) and (gap := residual - lengths[-1]) <= tolerance:
        return (int(lengths[-1]), *lengths[:-1][lengths[:-1] <= gap][-1:].tolist())
    paired = lengths[
        (2 * lengths <= residual)
        & (available[residual - lengths] > (2 * lengths == residual))
    ]
    return (residual - int(paired[-1]), int(paired[-1])) if len(paired) else None


def _enumerate_completions(available: np.ndarray) -> Iterator[Bin]:
    """Yield all feasible completions, fullest first. ``available`` is the histogram up to the residual capacity."""
    residual = len(available) - 1
    lengths = available.nonzero()[0].tolist()
    counts = available.tolist()

    # subset_sums[n] holds the totals reachable with the n shortest lengths, so no infeasible branch is explored.
    subset_sums = [1]
    residual_mask = (2 << residual) - 1
    for length in lengths:
        reachable = subset_sums[-1]
        for _ in range(min(counts[length], residual // length)):
            reachable |= reachable << length
        subset_sums.append(reachable & residual_mask)

    def enumerate_subsets(total: int, end: int) -> Iterator[Bin]:
        if not total:
            yield ()
        for index in reversed(range(bisect_right(lengths, total, hi=end))):
            length = lengths[index]
            for copies in range(min(counts[length], total // length), 0, -1):
                if subset_sums[index] >> (total - copies * length) & 1:
                    yield from (
                        (length,) * copies + rest
                        for rest in enumerate_subsets(total - copies * length, index)
                    )

    for total in reversed(range(subset_sums[-1].bit_length())):
        if subset_sums[-1] >> total & 1:
            yield from enumerate_subsets(total, len(lengths))


def _candidate_bins(histogram: np.ndarray) -> Iterator[Bin]:
    """Yield candidate bins containing the longest item: the heuristic choice, then the rest, fullest first."""
    capacity = len(histogram) - 1
    longest = int(histogram.nonzero()[0][-1])
    residual = capacity - longest
    if histogram[residual] > (residual == longest):
        # A single item that completes the bin exactly dominates all other completions.
        yield longest, residual
        return
    available = histogram[: residual + 1] - (np.arange(residual + 1) == longest)
    if preferred := _heuristic_completion(
        available, int(capacity * NEAR_FIT_TOLERANCE)
    ):
        yield longest, *preferred
    yield from (
        (longest, *completion)
        for completion in _enumerate_completions(available)
        if completion != preferred
    )


def _is_dominated(bin_items: Bin, histogram: np.ndarray) -> bool:
    """Return whether an unpacked item can be added, or can replace one shorter item or several no longer in total."""
    slack = len(histogram) - 1 - sum(bin_items)
    item_lengths, multi_item_sums = set(), set()
    for length in bin_items[1:]:
        multi_item_sums |= {total + length for total in item_lengths | multi_item_sums}
        item_lengths.add(length)
    can_improve = (
        any(
            histogram[total + 1 : total + slack + 1].any()
            for total in (0, *item_lengths)
        )
        if slack
        else False
    )
    return can_improve or any(
        histogram[total : total + slack + 1].any() for total in multi_item_sums
    )


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Return the best packing found by depth-first search within ``steps``; never worse than best-fit decreasing.

    The search fills one bin at a time. It prunes a branch once the accumulated waste plus the waste lower bound for
    the remaining items rules out beating the incumbent, and stops early when the incumbent meets the lower bound.
    """
    best = best_fit_decreasing(lengths, capacity)
    total = sum(lengths)
    histogram = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    min_bins = -(-(total + waste_lower_bound(histogram)) // capacity)

    def update_histogram(bin_items: Bin, delta: int) -> None:
        for length in bin_items:
            histogram[length] += delta

    # To bound memory, only the deepest bin keeps its candidate iterator. The others store an offset to resume from.
    path: list[tuple[Bin, int]] = []
    packed = 0
    candidates = enumerate(_candidate_bins(histogram), 1)
    while len(best) > min_bins and steps > 0:
        steps -= 1
        waste_budget = (len(best) - 1 - len(path)) * capacity - (total - packed)
        offset, bin_items = next(candidates, (0, ()))
        if bin_items and (waste := capacity - sum(bin_items)) <= waste_budget:
            update_histogram(bin_items, -1)
            if packed + sum(bin_items) == total:
                best = [*(completed_bin for completed_bin, _ in path), bin_items]
            elif (
                not _is_dominated(bin_items, histogram)
                and waste + waste_lower_bound(histogram) <= waste_budget
            ):
                path.append((bin_items, offset))
                packed = packed + sum(bin_items)
                candidates = enumerate(_candidate_bins(histogram), 1)
                continue
            update_histogram(bin_items, 1)
        elif offset == 1:
            continue
        elif path:
            bin_items, offset = path.pop()
            update_histogram(bin_items, 1)
            packed = packed - sum(bin_items)
            candidates = islice(enumerate(_candidate_bins(histogram), 1), offset, None)
            steps -= offset
        else:
            break
    return best
