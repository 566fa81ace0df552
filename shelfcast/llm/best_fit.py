"""Best-fit decreasing bin packing, in logarithmic time per item (Ding et al., 2024)."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class OpenBins:
    """Open bins indexed by free space, with a segment tree for best-fit lookups.

    Each node stores the maximum free space of any bin in its subtree, or 0 if there is none.
    """

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size`. Return its id and free space, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._n_leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._n_leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset. Sizes must be in 1..capacity; ties keep input order."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bins, offsets


class PackingPlan(NamedTuple):
    """The `best_fit_decreasing` assignment, encoded as runs of equal-size items in adjacent bins.

    A run starts at rank `first_item` and iterates over bins from `first_bin` by `step`, placing
    `per_bin` items in each, starting at `offset`. The capacity bounds the number of runs.
    """

    first_item: np.ndarray
    first_bin: np.ndarray
    step: np.ndarray
    per_bin: np.ndarray
    offset: np.ndarray
    size: np.ndarray

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins and offsets for the given item ranks. Rank 0 is the largest item."""
        run = np.searchsorted(self.first_item, ranks, "right") - 1
        bins_before, items_before = np.divmod(
            ranks - self.first_item[run], self.per_bin[run]
        )
        bins = self.first_bin[run] + bins_before * self.step[run]
        return bins, self.offset[run] + items_before * self.size[run]


def plan_packing(size_counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a plan from item counts per size, processing bins with equal free space as ranges."""
    open_ranges = OpenBins(capacity)
    ranges = []
    runs = []
    n_bins = n_placed = 0

    def add_open_range(bins: range, free_space: int) -> None:
        if bins and free_space:
            open_ranges.add(len(ranges), free_space)
            ranges.append(bins)

    for size, n_left in sorted(size_counts.items(), reverse=True):
        while n_left:
            if best_fit := open_ranges.take_tightest(size):
                bins, free_space = ranges[best_fit[0]], best_fit[1]
            else:
                bins, free_space = (
                    range(n_bins, n_bins - (-n_left // (capacity // size))),
                    capacity,
                )
                n_bins = bins.stop
            # A bin remains the best fit until this size no longer fits. Ties resolve in LIFO order.
            per_bin = free_space // size
            n_items = min(n_left, per_bin * len(bins))
            n_filled, remainder = divmod(n_items, per_bin)
            n_used = n_filled + (remainder > 0)
            add_open_range(bins[n_used:], free_space)
            add_open_range(bins[:n_filled][::-1], free_space - per_bin * size)
            add_open_range(bins[n_filled:n_used], free_space - remainder * size)
            runs.append(
                (n_placed, bins.start, bins.step, per_bin, capacity - free_space, size)
            )
            n_placed = n_placed + n_items
            n_left = n_left - n_items
    return PackingPlan(
        *np.array(runs, np.int64).reshape(-1, len(PackingPlan._fields)).T
    )
