"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from a histogram of chunk lengths.

Large chunks are sorted by length, split into groups of equal cardinality and rounded up to their group's maximum
length. For these few sizes, a linear program chooses how often to use each packing pattern. The actual lengths then
replace the rounded sizes, and the remaining chunks, mostly small ones, are packed using best-fit decreasing.

Sequences with the same layout are processed as one run, so time and memory depend on the capacity, not the chunk counts.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_MAX_PRICING_ROUNDS = 200


class Slots(NamedTuple):
    """A range of slots for chunks of one `length`, starting at rank `first_rank`. It spans `sequences` sequences
    starting at `first_sequence`, each with `per_sequence` contiguous slots starting at `offset`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


class _Run(NamedTuple):
    """Consecutive sequences that each hold `used` tokens."""

    first: int
    count: int
    used: int

    def split(self, count: int) -> tuple["_Run", "_Run"]:
        count = min(count, self.count)
        return _Run(self.first, count, self.used), _Run(
            self.first + count, self.count - count, self.used
        )


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    small_chunk_ratio: float,
    num_groups: int,
) -> list[Slots]:
    """Allocate a slot for every chunk in `histogram`, which maps lengths (1 to `capacity`) to chunk counts.

    Lengths up to `small_chunk_ratio * capacity` are considered small; the rest are split into `num_groups` groups.
    Sequences are numbered from 0 and filled contiguously.
    """
    allocator = _SlotAllocator(capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_chunk_ratio * capacity < length < capacity
    }
    groups = linear_groups(large_counts, num_groups)
    demand = {size: sum(count for _, count in queue) for size, queue in groups.items()}
    for pattern, num_sequences in solve_cutting_stock(demand, capacity):
        runs = [allocator.open(num_sequences)]
        for size in pattern:
            runs = [
                subrun
                for run in runs
                for subrun in allocator.substitute(run, groups[size])
            ]
        allocator.release(*runs)
    for length in sorted(histogram, reverse=True):
        allocator.best_fit(length, histogram[length])
    return allocator.slots


def linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its actual lengths and their counts, merging groups that round to the same size."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups, size, remaining = defaultdict(deque), 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining:
                size, remaining = length, cardinality
            assigned = min(count, remaining)
            groups[size].append((length, assigned))
            count = count - assigned
            remaining = remaining - assigned
    return groups


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (pattern, count) pairs that approximately minimize the number of sequences needed to meet `demand`.

    Solves the cutting-stock linear program by column generation (Gilmore and Gomory, 1961) and rounds the solution
    down, which leaves less than one sequence per size unallocated.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    # Perturb the demands, since equal values would make most pivots degenerate. Rounding removes the perturbation.
    rhs = (
        np.array([demand[size] for size in sizes.tolist()])
        + np.sqrt(np.arange(2, len(sizes) + 2)) * 1e-3
    )
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    for _ in range(_MAX_PRICING_ROUNDS):
        if not _pivot_in(
            _solve_knapsack(sizes, basis_inv.sum(axis=0), capacity),
            basis,
            basis_inv,
            rhs,
        ):
            break
        # One Newton step corrects the floating-point error accumulated in the inverse during pivoting.
        basis_inv += basis_inv @ (np.eye(len(sizes)) - basis @ basis_inv)
    pattern_counts = np.floor(basis_inv @ rhs).astype(np.int64)
    return [
        (np.repeat(sizes, column).tolist(), int(count))
        for column, count in zip(basis.T, pattern_counts)
        if count > 0
    ]


def _solve_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack: for each size, return the highest-value pattern containing it, as counts per size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, np.intp)
    for start in range(sizes[-1], capacity + 1, sizes[-1]):
        capacities = np.arange(start, min(start + sizes[-1], capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices, 0
        )
        best_value[capacities], best_item[capacities] = candidate_values.max(
            axis=1
        ).clip(0), candidate_values.argmax(axis=1)

    patterns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_idx := np.flatnonzero(best_value[capacities] > 0)):
        item_idx = best_item[capacities[active_idx]]
        patterns[active_idx, item_idx] += 1
        capacities[active_idx] -= sizes[item_idx]
    return patterns


def _pivot_in(
    candidates: np.ndarray, basis: np.ndarray, basis_inv: np.ndarray, rhs: np.ndarray
) -> bool:
    """Apply simplex pivots in place while a candidate reduces the sequence count. Return whether any entered the basis."""
    for num_pivots in range(len(candidates)):
        candidate_values = candidates @ basis_inv.sum(axis=0)
        if candidate_values.max() <= 1 + _TOLERANCE:
            return num_pivots > 0
        entering = candidates[candidate_values.argmax()]
        direction = basis_inv @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            ((basis_inv[eligible_rows] @ rhs) / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(direction)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        basis_inv[leaving], basis[:, leaving] = pivot_row, entering
    return True


class _SlotAllocator:
    """Tracks allocated slots and indexes the available runs by free space per sequence."""

    def __init__(self, capacity: int):
        self.slots: list[Slots] = []
        self._capacity = capacity
        self._sequences = 0
        self._placed = Counter()
        self._runs = defaultdict(list)
        self._has_runs = np.zeros(capacity + 1, bool)

    def open(self, count: int) -> _Run:
        self._sequences += count
        return _Run(self._sequences - count, count, 0)

    def release(self, *runs: _Run) -> None:
        """Make the free space in these runs available to `best_fit`."""
        for run in runs:
            if run.count:
                self._runs[self._capacity - run.used].append(run)
                self._has_runs[self._capacity - run.used] = True

    def substitute(self, run: _Run, group: deque[tuple[int, int]]) -> Iterator[_Run]:
        """Assign the group's next chunk to each sequence in the run, and yield the resulting runs."""
        while run.count:
            length, count = group.popleft()
            target, run = run.split(count)
            if count > target.count:
                group.appendleft((length, count - target.count))
            yield self._put(target, length, 1)

    def best_fit(self, length: int, total: int) -> None:
        """Assign each unallocated chunk of this length to the fullest sequence with enough free space."""
        while remaining := total - self._placed[length]:
            free_space = length + int(self._has_runs[length:].argmax())
            if self._has_runs[free_space]:
                per_sequence = min(remaining, free_space // length)
                target, unused = (
                    self._runs[free_space].pop().split(remaining // per_sequence)
                )
                self._has_runs[free_space] = bool(self._runs[free_space])
                self.release(unused)
            else:
                per_sequence = min(remaining, self._capacity // length)
                target = self.open(remaining // per_sequence)
            self.release(self._put(target, length, per_sequence))

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        self.slots.append(
            Slots(
                length,
                self._placed[length],
                run.first,
                run.count,
                per_sequence,
                run.used,
            )
        )
        self._placed[length] += run.count * per_sequence
        return run._replace(used=run.used + length * per_sequence)
