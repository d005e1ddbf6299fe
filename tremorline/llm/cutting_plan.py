"""Plan how to pack pieces into as few sequences as possible, using only their length histogram.

The configuration linear program (Gilmore and Gomory, 1961) chooses how many sequences use each configuration.
It is solved by multiplicative weights (Garg and Könemann, 1998): each length has a price, a knapsack finds the
highest-value configuration, some amount of it is added, and the prices of the lengths it covers are reduced. The
fractional solution is then rounded to whole sequences. Runtime depends on the capacity, not the number of pieces.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Above this many distinct lengths, adjacent lengths are bucketed into classes represented by their mean length.
LENGTH_CLASSES = 256

# Each multiplicative weights pass uses a smaller step size and warm-starts from the previous pass's prices.
_STEP_SIZES = (0.1, 0.03, 0.01)
_COVERS_PER_PASS = 12


class Pattern(NamedTuple):
    """A packing pattern: `pieces` maps length to count, and `sequences` is the number of sequences that use it."""

    sequences: int
    pieces: Counter[int]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that exactly cover a histogram of piece lengths from 1 to `capacity`."""
    if not histogram:
        return []
    lengths, counts = np.array(sorted(histogram.items())).T
    class_width = (
        1 if len(lengths) <= LENGTH_CLASSES else math.ceil(capacity / LENGTH_CLASSES)
    )
    _, classes = np.unique((lengths - 1) // class_width, return_inverse=True)
    demands = np.bincount(classes, counts)
    mean_lengths = np.rint(np.bincount(classes, lengths * counts) / demands).astype(int)
    amounts = solve_configurations(mean_lengths, demands, capacity)
    return list(
        _round_to_patterns(
            amounts,
            mean_lengths.tolist(),
            dict(zip(lengths.tolist(), classes.tolist())),
            histogram,
            capacity,
        )
    )


def solve_configurations(
    lengths: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Return the fractional sequence count per configuration (indices into the ascending `lengths`, longest first)."""
    log_prices = np.log(lengths / capacity)
    for step_size in _STEP_SIZES:
        amounts: dict[tuple[int, ...], float] = defaultdict(float)
        remaining_demand = _COVERS_PER_PASS * demands.astype(float)
        while (is_unmet := remaining_demand > 1e-9 * demands).any():
            prices = np.exp(
                np.where(is_unmet, log_prices - log_prices[is_unmet].max(), -np.inf)
            )
            configuration = solve_pricing_knapsack(lengths, prices, capacity)
            used, copies = np.unique(configuration, return_counts=True)
            amount = (np.minimum(demands, remaining_demand)[used] / copies).min()
            amounts[configuration] += amount / _COVERS_PER_PASS
            remaining_demand[used] -= amount * copies
            log_prices[used] -= step_size * amount * copies / demands[used]
    return amounts


def solve_pricing_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[int, ...]:
    """Solve the unbounded knapsack problem over ascending lengths, skipping lengths dominated by shorter ones."""
    best, undominated = np.zeros(capacity + 1), []
    for index, (length, price) in enumerate(zip(lengths.tolist(), prices.tolist())):
        if price > best[length]:
            undominated.append(index)
            while length <= capacity:
                np.maximum(best[length:], best[:-length] + price, out=best[length:])
                length, price = 2 * length, 2 * price
    chosen = []
    free_space = capacity
    candidates = np.array(undominated)
    while len(candidates := candidates[lengths[candidates] <= free_space]):
        chosen.append(
            int(
                candidates[
                    (
                        best[free_space - lengths[candidates]] + prices[candidates]
                    ).argmax()
                ]
            )
        )
        free_space -= lengths[chosen[-1]]
    return tuple(sorted(chosen, reverse=True))


def _round_to_patterns(
    amounts: Mapping[tuple[int, ...], float],
    mean_lengths: list[int],
    class_by_length: Mapping[int, int],
    histogram: Mapping[int, int],
    capacity: int,
) -> Iterator[Pattern]:
    """Round fractional configurations of length classes to whole sequences of actual lengths.

    Each sequence starts with the longest remaining piece and uses a configuration that begins with its class and
    still has quota. Each further slot takes the longest piece that leaves enough space for the later slots. Any
    space left after rounding is filled by best fit.
    """
    quotas: dict[int, dict[tuple[int, ...], float]] = defaultdict(dict)
    for configuration, amount in amounts.items():
        quotas[configuration[0]][configuration[1:]] = amount
    inventory = _PieceInventory(histogram)
    while inventory.lengths:
        longest = inventory.lengths[-1]
        class_quotas = quotas[class_by_length[longest]]
        slots = max(class_quotas, key=class_quotas.get, default=())
        pieces = Counter([longest])
        free_space = capacity - longest
        reserved = sum(mean_lengths[slot] for slot in slots)
        for slot in slots:
            reserved -= mean_lengths[slot]
            free_space -= inventory.add_longest(pieces, free_space - reserved)
        while length := inventory.add_longest(pieces, free_space):
            free_space -= length
        quota = class_quotas.pop(slots, math.inf)
        sequences = inventory.take(pieces, at_most=quota)
        if quota > sequences and quota != math.inf:
            class_quotas[slots] = quota - sequences
        yield Pattern(sequences, pieces)


class _PieceInventory:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def add_longest(self, pieces: Counter[int], free_space: int) -> int:
        """Add the longest available piece that fits in `free_space` to `pieces`. Return its length, or 0 if none."""
        for index in reversed(range(bisect_right(self.lengths, free_space))):
            length = self.lengths[index]
            if pieces[length] < self.counts[length]:
                pieces[length] += 1
                return length
        return 0

    def take(self, pieces: Counter[int], at_most: float) -> int:
        """Remove as many full sets of `pieces` as possible, up to `at_most` but at least one, and return the count."""
        set_count = max(
            1,
            int(
                min(
                    at_most,
                    *(
                        self.counts[length] // copies
                        for length, copies in pieces.items()
                    ),
                )
            ),
        )
        for length, copies in pieces.items():
            self.counts[length] -= set_count * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return set_count
