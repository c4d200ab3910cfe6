"""Candidate filters for the set-similarity join, applied to the prefix entries of one tile.

An entry records a token and its position in a line's prefix. Entries are small and numerous, so they are
packed into one binary value per bucket for the shuffle.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalflow.llm.arrays import (
    to_binary_array,
    bounded_slices,
    from_binary_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from pedalflow.llm.line_sets import SIGNATURE_WORDS

LINE_FIELDS = [("doc", "<i8"), ("variant", "<i8"), ("line_no", "<i4")]
ENTRY_DTYPE = np.dtype(
    [
        *LINE_FIELDS,
        ("size", "<i4"),
        ("position", "<i4"),
        ("token", "<i4"),
        ("signature", "<u8", SIGNATURE_WORDS),
    ]
)
INITIAL_SCAN_STEP = 64
PAIR_BATCH_SIZE = 200_000


def pack_entries(line_sets: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Pack the sets' prefix entries into one binary value per ``bucket`` and ``is_probe`` combination."""
    lines = np.zeros(len(line_sets), ENTRY_DTYPE)
    for name, _ in LINE_FIELDS:
        lines[name] = line_sets["line"].field(name).to_numpy()
    lines["size"] = line_sets["size"].to_numpy()
    lines["signature"] = from_binary_array(line_sets["signature"], np.uint64).reshape(
        -1, SIGNATURE_WORDS
    )

    lengths = pc.list_value_length(line_sets["prefix"]).to_numpy()
    tokens = line_sets["prefix"].flatten().to_numpy()
    line_idx = lengths_to_segment_ids(lengths)
    group_keys = (
        tokens.astype(np.int64) % num_buckets * 2
        + line_sets["is_probe"].to_numpy(zero_copy_only=False)[line_idx]
    )
    order = np.argsort(
        group_keys.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
    )
    entries = lines.take(line_idx[order])
    entries["token"] = tokens[order]
    entries["position"] = concat_ranges(
        line_sets["first_position"].to_numpy(), lengths
    )[order]
    group_keys, counts = np.unique(group_keys, return_counts=True)
    packed = to_binary_array(entries, counts)
    return pa.record_batch(
        {"bucket": group_keys // 2, "is_probe": group_keys % 2 == 1, "entries": packed}
    )


def find_tile_candidates(tile: pa.Table, threshold: Fraction, limit: int) -> pa.Table:
    """Pair each probe ``line`` with up to ``limit`` ``earlier`` lines per entry that pass all filters.

    An extra row with a null ``earlier`` marks a line that may have more candidates.
    """
    targets = from_binary_array(tile["entries"].filter(tile["is_target"]), ENTRY_DTYPE)
    targets = targets.take(np.argsort(_sort_keys(targets["token"], targets["size"])))
    is_self_join = tile["is_probe"].equals(tile["is_target"])
    probes = (
        targets
        if is_self_join
        else from_binary_array(tile["entries"].filter(tile["is_probe"]), ENTRY_DTYPE)
    )
    probe_idx, target_idx, has_more = _scan_candidates(
        probes, targets, threshold, limit
    )
    incomplete_idx = np.flatnonzero(has_more | tile["is_partial"][0].as_py())
    earlier_lines = _lines(targets[target_idx])
    return pa.table(
        {
            "line": _lines(probes[np.append(probe_idx, incomplete_idx)]),
            "earlier": pa.concat_arrays(
                [earlier_lines, pa.nulls(len(incomplete_idx), earlier_lines.type)]
            ),
        }
    )


def _scan_candidates(
    probes: np.ndarray, targets: np.ndarray, threshold: Fraction, limit: int
) -> tuple[np.ndarray, ...]:
    """Return the probe and target indices of candidate pairs, and a mask of probes truncated at ``limit``.

    The scan step grows exponentially and a probe stops early once it exceeds the limit. This avoids an
    all-pairs comparison in large clusters of near-duplicates, where every step finds matches.
    """
    cursor, end = _length_filter(probes, targets, threshold)
    pair_filter = _PairFilter(probes, targets, threshold)
    match_counts = np.zeros(len(probes), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    active = np.flatnonzero(cursor < end)
    step = INITIAL_SCAN_STEP
    while active.size:
        lengths = np.minimum(end[active] - cursor[active], step)
        for batch in bounded_slices(lengths, PAIR_BATCH_SIZE):
            batch_probes = active[batch]
            probe, target = pair_filter(
                np.repeat(batch_probes, lengths[batch]),
                concat_ranges(cursor[batch_probes], lengths[batch]),
            )
            within_limit = (
                match_counts[probe]
                + np.arange(len(probe))
                - np.searchsorted(probe, probe)
                < limit
            )
            pairs.append(np.stack([probe[within_limit], target[within_limit]]))
            np.add.at(match_counts, probe, 1)
        cursor[active] += lengths
        active = active[
            (cursor[active] < end[active]) & (match_counts[active] <= limit)
        ]
        step = 4 * step
    return *np.hstack(pairs), match_counts > limit


def _length_filter(
    probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each probe's range of targets with the same token and a size its remaining tokens can match."""
    numerator, denominator = threshold.as_integer_ratio()
    size = probes["size"].astype(np.int64)
    keys = _sort_keys(targets["token"], targets["size"])
    min_size = -(-size * numerator // denominator)
    max_size = (size - probes["position"]) * (
        numerator + denominator
    ) // numerator - size
    start = np.searchsorted(keys, _sort_keys(probes["token"], min_size))
    return start, np.searchsorted(
        keys, _sort_keys(probes["token"], max_size.clip(0, 2**32 - 1)), "right"
    )


class _PairFilter:
    """Keep pairs that pass the signature and positional filters and whose target precedes the probe."""

    def __init__(
        self, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
    ) -> None:
        # For sets that meet the threshold, the symmetric difference is at most this fraction of their summed sizes.
        max_diff_ratio = float((1 - threshold) / (1 + threshold)) * (1 + 1e-6)
        self._probes = probes
        self._targets = targets
        self._threshold = threshold
        self._allowances = [
            (max_diff_ratio * side["size"]).astype(np.float32)
            for side in (probes, targets)
        ]
        self._words = list(
            zip(probes["signature"].T.copy(), targets["signature"].T.copy())
        )

    def __call__(
        self, probe: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        diff_budget = self._allowances[0].take(probe) + self._allowances[1].take(target)
        for probe_values, target_values in self._words:
            diff_budget -= np.bitwise_count(
                probe_values.take(probe) ^ target_values.take(target)
            )
            valid_idx = np.flatnonzero(diff_budget >= 0)
            probe = probe.take(valid_idx)
            target = target.take(valid_idx)
            diff_budget = diff_budget.take(valid_idx)

        is_earlier = np.zeros(len(probe), bool)
        for name, _ in reversed(LINE_FIELDS):
            probe_values = self._probes[name][probe]
            target_values = self._targets[name][target]
            is_earlier = (target_values < probe_values) | (
                (target_values == probe_values) & is_earlier
            )
        probe = probe[is_earlier]
        target = target[is_earlier]

        probe_values = self._probes.take(probe)
        target_values = self._targets.take(target)
        max_overlap = np.minimum(
            probe_values["size"] - probe_values["position"],
            target_values["size"] - target_values["position"],
        )
        max_overlap, (numerator, denominator) = (
            max_overlap.astype(np.int64),
            self._threshold.as_integer_ratio(),
        )
        can_match = max_overlap * denominator >= numerator * (
            probe_values["size"] - max_overlap + target_values["size"]
        )
        return probe[can_match], target[can_match]


def _sort_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens.astype(np.int64) << 32 | sizes


def _lines(entries: np.ndarray) -> pa.Array:
    return pa.record_batch(
        {name: entries[name].copy() for name, _ in LINE_FIELDS}
    ).to_struct_array()
