"""Skew-resistant joins that only broadcast data of bounded size."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    shiftright,
)

from tremorline.scratch import Checkpoint

# About 150 MB as a hash table of 64-bit keys.
MAX_BROADCAST_KEYS = 4_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# After removing this many of the most frequent keys, each remaining key has under 0.01 percent of the rows.
CROWDED_KEYS = 10_000
# Maximum number of key ranges pushed down to a scan.
MAX_PUSHED_RANGES = 48

_RANGE_BITS = (0, 4, 8, 12, 16, 24)
# Leaves 20 bits, or about a million ranges, regardless of the key distribution.
_WIDEST_RANGE_BITS = 44


def look_up(
    rows: DataFrame,
    table: Checkpoint,
    keys: Sequence[str],
    weight: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Inner-join potentially skewed rows to a lookup table with one row per key.

    A small table is broadcast in full. For a large table, only the hot keys are broadcast and the
    remaining keys use a shuffle join. That reads `rows` twice, so it should be a plain scan.

    Args:
        weight: Column of `table` holding each key's row count, or an upper bound on it.
        max_bytes: Size threshold for broadcasting the whole table. Defaults to `MAX_BROADCAST_BYTES`.
    """
    keys = list(keys)
    if table.memory_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes):
        return rows.join(broadcast(table.rows), keys)
    hot_keys_df = broadcast(table.rows.orderBy(desc(weight), *keys).limit(CROWDED_KEYS))
    return rows.join(hot_keys_df, keys).unionByName(
        rows.join(hot_keys_df, keys, "left_anti").join(table.rows, keys)
    )


class KeyFilter:
    """Pre-filters a large table for a join with a batch, keeping every row whose integer key is in the batch.

    An outer or anti join cannot broadcast its preserved side, so joining a batch to the log would shuffle
    the log. Instead, the batch's keys are broadcast to filter the table at scan time. If there are too many
    keys, they are bucketed into ranges until they fit. Event ids are sequential, so even a very large batch
    covers few ranges. Sparse keys only make the filter less selective.

    The largest gaps between keys are also excluded by a pushed-down literal predicate, which Parquet
    evaluates against its statistics without reading the rows.

    Pass `batch_rows`, an upper bound on the batch's row count, to avoid counting the batch.
    """

    def __init__(
        self, batch: DataFrame, key: str = "event_id", batch_rows: int | None = None
    ):
        fits_broadcast = (
            batch.count() if batch_rows is None else batch_rows
        ) <= MAX_BROADCAST_KEYS
        self._key = key
        self._bits = 0 if fits_broadcast else _bits_to_drop(batch, key)
        key_ranges = batch.select(
            shiftright(key, self._bits).alias("key_range")
        ).dropna()
        self._ranges = key_ranges if fits_broadcast else key_ranges.distinct()
        self._sorted = np.unique(self._ranges.toArrow()["key_range"].to_numpy())

    def overlaps(self, min_key: int, max_key: int) -> bool:
        """Return whether the batch may contain a key between `min_key` and `max_key`, inclusive."""
        index = np.searchsorted(self._sorted, min_key >> self._bits)
        return (
            index < len(self._sorted) and self._sorted[index] <= max_key >> self._bits
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter a table to rows whose key may be in the batch. Apply this directly to a scan."""
        in_range = shiftright(self._key, self._bits) == col("key_range")
        return table.filter(self._outside_widest_gaps()).join(
            broadcast(self._ranges), in_range, "left_semi"
        )

    def _outside_widest_gaps(self) -> Column:
        gaps = np.diff(self._sorted).astype(np.uint64)
        top_gap_indices = np.sort(
            np.argsort(gaps, kind="stable")[::-1][: MAX_PUSHED_RANGES - 1]
        )
        runs = [
            run
            for run in np.split(
                self._sorted, top_gap_indices[gaps[top_gap_indices] > 1] + 1
            )
            if len(run)
        ]
        bounds = [
            (int(run[0]) << self._bits, (int(run[-1]) + 1 << self._bits) - 1)
            for run in runs
        ]
        predicates = [
            f"{self._key} >= {min_key}L AND {self._key} <= {max_key}L"
            for min_key, max_key in bounds
        ]
        return expr(" OR ".join(predicates) or "false")


def _bits_to_drop(batch: DataFrame, key: str) -> int:
    """Return the smallest right shift that leaves the batch with few enough distinct keys to broadcast."""
    estimates = batch.agg(
        *(
            hll_sketch_estimate(hll_sketch_agg(shiftright(key, bits)))
            for bits in _RANGE_BITS
        )
    )
    # The HyperLogLog estimates have about 2 percent error, so half the limit is a safe margin.
    valid_shifts = (
        bits
        for bits, range_count in zip(_RANGE_BITS, estimates.first())
        if 2 * range_count <= MAX_BROADCAST_KEYS
    )
    return next(valid_shifts, _WIDEST_RANGE_BITS)
