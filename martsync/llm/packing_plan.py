"""Plan bin packing from a histogram of chunk lengths using linear grouping (de la Vega and Lueker, 1981).

Large chunks are sorted into groups of equal cardinality and rounded up to their group's maximum length.
A linear program finds the best configurations of the few resulting sizes (Gilmore and Gomory, 1961).
Actual lengths then fill the rounded slots, and the remaining chunks are packed by best-fit decreasing.

Sequences with the same layout are handled as one group, so time and memory depend on the capacity
and the number of groups, but not on the number of chunks.
"""

from __future__ import annotations

import bisect
import math
from operator import attrgetter
from typing import NamedTuple

import numpy as np

DEFAULT_NUM_GROUPS = 512
# Chunks above the given fraction of capacity are large. Rounding wastes space, so a lower fraction is tried
# only while the best plan exceeds the total-length lower bound by more than ``PACKING_TOLERANCE``.
SMALL_CHUNK_FRACTIONS = (1 / 3, 1 / 4, 1 / 8)
PACKING_TOLERANCE = 1e-3
# The LP solver stops when it is provably within this gap of the optimum, or at the pricing round limit.
OPTIMALITY_GAP = 1e-4
MAX_PRICING_ROUNDS = 400
EPSILON = 1e-9


class SequenceGroup(NamedTuple):
    """``count`` sequences, each with ``room`` free capacity and the same ``slots``: (length, repeats) pairs."""

    count: int
    room: int
    slots: tuple[tuple[int, int], ...] = ()

    def add(self, count: int, length: int, repeats: int) -> SequenceGroup:
        return SequenceGroup(
            count, self.room - length * repeats, (*self.slots, (length, repeats))
        )


class PackingPlan:
    """Maps each chunk's global rank, in ascending length order, to a sequence and offset."""

    def __init__(self, seq_groups: list[SequenceGroup]) -> None:
        runs, self.sequences = [], 0
        for seq_group in seq_groups:
            offset = 0
            for length, repeats in seq_group.slots:
                runs.append(
                    (length, seq_group.count * repeats, self.sequences, offset, repeats)
                )
                offset += length * repeats
            self.sequences += seq_group.count
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._length, chunk_counts, self._sequence, self._offset, self._times = columns
        self._first_rank = chunk_counts.cumsum() - chunk_counts

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset for each rank."""
        run_idx = self._first_rank.searchsorted(ranks, side="right") - 1
        sequence_idx, slot_idx = np.divmod(
            ranks - self._first_rank[run_idx], self._times[run_idx]
        )
        return (
            self._sequence[run_idx] + sequence_idx,
            self._offset[run_idx] + slot_idx * self._length[run_idx],
        )


def plan_packing(
    histogram: dict[int, int], capacity: int, num_groups: int = DEFAULT_NUM_GROUPS
) -> PackingPlan:
    """Build a packing plan for ``histogram[length]`` chunks of each length."""
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    plans = []
    for fraction in SMALL_CHUNK_FRACTIONS:
        plans.append(_build_plan(histogram, capacity, num_groups, fraction * capacity))
        if plans[-1].sequences <= (1 + PACKING_TOLERANCE) * lower_bound:
            break
    return min(plans, key=attrgetter("sequences"))


def _build_plan(
    histogram: dict[int, int], capacity: int, num_groups: int, max_small_length: float
) -> PackingPlan:
    large_counts = {
        length: count
        for length, count in histogram.items()
        if max_small_length < length < capacity
    }
    size_groups = build_linear_groups(large_counts, num_groups)
    sizes = np.array(list(size_groups), np.int64)
    demand = np.array(
        [sum(group.values()) for group in size_groups.values()], np.float64
    )

    seq_groups = []
    for configuration, num_sequences in solve_configuration_lp(sizes, demand, capacity):
        filled_groups = [SequenceGroup(num_sequences, capacity)]
        for size in sizes.repeat(configuration).tolist():
            filled_groups = [
                subgroup
                for seq_group in filled_groups
                for subgroup in _assign_actual_lengths(seq_group, size_groups[size])
            ]
        seq_groups += [seq_group for seq_group in filled_groups if seq_group.slots]

    unassigned = [item for item in histogram.items() if item[0] not in large_counts]
    unassigned += [item for group in size_groups.values() for item in group.items()]
    return PackingPlan(
        _pack_best_fit(seq_groups, sorted(unassigned, reverse=True), capacity)
    )


def build_linear_groups(
    histogram: dict[int, int], num_groups: int
) -> dict[int, dict[int, int]]:
    """Map each rounded size to a histogram of its actual lengths, longest first. Groups with the same rounded size are merged."""
    cardinality = math.ceil(sum(histogram.values()) / num_groups)
    size_groups: dict[int, dict[int, int]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = size_groups.setdefault(length, {})
                free_slots = cardinality
            num_assigned = min(count, free_slots)
            group[length] = group.get(length, 0) + num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return size_groups


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return the configurations (chunks per size) that meet demand in the fewest sequences, with counts rounded down.

    Uses the revised simplex method with column generation. The dual values price the sizes, and a
    configuration enters the basis when its value exceeds the cost of one sequence.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly, since equal demands would make most pivots degenerate.
    solution = basis_inv @ (
        demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    for _ in range(MAX_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        values = candidates @ dual_prices
        if solution.sum() <= (1 + OPTIMALITY_GAP) * max(
            solution.sum() / values.max(), sizes @ demand / capacity
        ):
            break
        while values.max() > 1 + OPTIMALITY_GAP / 2:
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            step_sizes = np.where(
                direction > EPSILON, solution / np.maximum(direction, EPSILON), np.inf
            )
            leaving = step_sizes.argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > EPSILON)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = np.maximum(solution - step_sizes[leaving] * direction, 0)
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step_sizes[leaving],
            )
            values -= (values.max() - 1) * (candidates @ pivot_row)
    return [
        (configuration, int(count + 0.01))
        for configuration, count in zip(basis, solution)
        if count + 0.01 >= 1
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using an unbounded knapsack table over remaining capacity."""
    min_size = int(sizes.min())
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        feasible_items = np.flatnonzero(sizes <= capacities[-1])
        remaining = capacities[:, None] - sizes[feasible_items]
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices[feasible_items], 0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(min=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0,
            feasible_items[candidate_values.argmax(axis=1)],
            -1,
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[capacities] >= 0)):
        selected_items = best_item[capacities[active_rows]]
        configurations[active_rows, selected_items] += 1
        capacities[active_rows] -= sizes[selected_items]
    return configurations


def _assign_actual_lengths(
    seq_group: SequenceGroup, histogram: dict[int, int]
) -> list[SequenceGroup]:
    """Assign one chunk to each sequence in the group while chunks remain, consuming ``histogram`` in place."""
    subgroups, remaining = [], seq_group.count
    while remaining and histogram:
        length = next(iter(histogram))
        num_assigned = min(remaining, histogram[length])
        subgroups.append(seq_group.add(num_assigned, length, 1))
        remaining, histogram[length] = (
            remaining - num_assigned,
            histogram[length] - num_assigned,
        )
        if not histogram[length]:
            del histogram[length]
    return [*subgroups, seq_group._replace(count=remaining)] if remaining else subgroups


def _pack_best_fit(
    seq_groups: list[SequenceGroup], length_counts: list[tuple[int, int]], capacity: int
) -> list[SequenceGroup]:
    """Assign each chunk to the sequence with the tightest fit, opening a new sequence if none has space."""
    by_free_capacity = attrgetter("room")
    seq_groups = sorted(seq_groups, key=by_free_capacity)
    for length, count in length_counts:
        while count:
            idx = bisect.bisect_left(seq_groups, length, key=by_free_capacity)
            seq_group = (
                seq_groups.pop(idx)
                if idx < len(seq_groups)
                else SequenceGroup(count, capacity)
            )
            repeats = min(count, seq_group.room // length)
            num_used = min(seq_group.count, count // repeats)
            bisect.insort(
                seq_groups,
                seq_group.add(num_used, length, repeats),
                key=by_free_capacity,
            )
            if seq_group.slots and num_used < seq_group.count:
                bisect.insort(
                    seq_groups,
                    seq_group._replace(count=seq_group.count - num_used),
                    key=by_free_capacity,
                )
            count -= num_used * repeats
    return seq_groups
