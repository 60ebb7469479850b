"""Re-Pair grammar compression of a sequence of ids, with random access.

Larsson and Moffat, "Off-line dictionary-based compression" (2000), repeatedly replace the most
frequent pair of symbols with a new symbol. This implementation replaces a whole tier of frequent
pairs in each pass. Where occurrences overlap, the more frequent pair takes precedence.
"""

from dataclasses import dataclass

import numpy as np

from wirelake.llm.arrays import (
    PairTable,
    lengths_to_offsets,
    pack_pair_keys,
    concat_ranges,
    find_run_starts,
    mix64,
)

# A rule costs three integers to store and saves one per use.
MIN_PAIR_COUNT = 4
_TIER_RATIO = 32
_ABSORBED = -1


@dataclass(frozen=True)
class Grammar:
    """Ids compressed into a `sequence` of grammar symbols.

    The lowest-numbered symbols map to the ids in `terminals`. Every other symbol is a rule that
    produces its `left` symbol followed by its `right` symbol. `lengths` holds the number of ids
    each rule expands to.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in [`start`, `stop`), expanding only symbols that overlap the range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        expanded = np.zeros(max(stop - start, 0), np.int32)
        symbols = self.sequence.astype(np.int32)
        positions = offsets[:-1] - start
        while len(symbols) and len(expanded):
            if len(expanded) < offsets[-1]:
                in_range = (positions < len(expanded)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Rule symbols are placeholders, overwritten by their first child in the next iteration.
            expanded[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= first_rule)
            rules = symbols.take(nonterminal_idx) - np.int64(first_rule)
            positions = positions.take(nonterminal_idx)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.terminals.astype("<u4").take(expanded)


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by replacing pairs in descending order of frequency.

    Stops when no pair has `MIN_PAIR_COUNT` non-overlapping occurrences. If a pair is too rare, so
    is any pair that later rules could form across the same boundary. A symbol between two such
    boundaries is therefore final, and later passes skip it.
    """
    is_present = np.bincount(ids) > 0
    sequence = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    terminals = np.flatnonzero(is_present)
    left, right = np.zeros((2, 0), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    min_count = len(ids)
    active_pos = np.arange(len(ids))
    can_pair = active_pos < len(ids) - 1
    while len(active_pos) > MIN_PAIR_COUNT:
        symbols = sequence.take(active_pos)
        keys = pack_pair_keys(symbols[:-1], symbols[1:])
        count_mask = can_pair[:-1].copy()
        count_mask[
            _alternate_run_positions(
                count_mask[1:] & count_mask[:-1] & (keys[1:] == keys[:-1])
            )
        ] = False
        pairs, min_count = _next_tier(keys[count_mask], min_count)
        ranks = PairTable(pairs, np.arange(len(pairs))).get(keys)
        ranks[~can_pair[:-1]] = PairTable.MISSING
        merge_pos = _select_non_overlapping(ranks)
        is_frequent = (
            np.bincount(ranks.take(merge_pos), minlength=len(pairs)) >= MIN_PAIR_COUNT
        )
        merge_pos = merge_pos[is_frequent.take(ranks.take(merge_pos))]

        sequence[active_pos.take(merge_pos)] = (
            len(lengths) - 1 + np.cumsum(is_frequent)
        ).take(ranks.take(merge_pos))
        sequence[active_pos.take(merge_pos + 1)] = _ABSORBED
        new_left, new_right = np.divmod(pairs[is_frequent].view(np.int64), 2**32)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])

        if min_count == MIN_PAIR_COUNT:
            can_pair[:-1] = ranks != PairTable.MISSING
        can_pair[merge_pos] = can_pair.take(merge_pos + 1)
        keep_mask = can_pair | np.roll(can_pair, 1)
        keep_mask[merge_pos + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        active_pos = active_pos.take(keep_idx)
        can_pair = can_pair.take(keep_idx)
    sequence = sequence[sequence != _ABSORBED]
    return Grammar(terminals, left, right, lengths[len(terminals) :], sequence)


def _next_tier(keys: np.ndarray, prev_min_count: int) -> tuple[np.ndarray, int]:
    """Return the next pairs to replace, most frequent first, and the tier's count threshold."""
    sorted_keys = np.sort(keys)
    frequent_keys = sorted_keys.take(
        np.flatnonzero(
            sorted_keys[MIN_PAIR_COUNT - 1 :] == sorted_keys[: 1 - MIN_PAIR_COUNT]
        )
    )
    run_starts = find_run_starts(frequent_keys)
    counts = np.diff(run_starts, append=len(frequent_keys)) + MIN_PAIR_COUNT - 1
    min_count = max(
        MIN_PAIR_COUNT, min(prev_min_count, counts.max(initial=0)) // _TIER_RATIO
    )
    pairs = frequent_keys[run_starts[counts >= min_count]]
    counts = counts[counts >= min_count]
    # Break ties by hash: in id order, a repeated passage might shrink by only one pair per pass.
    tie_breakers = (mix64(pairs) >> 40).view(np.int64)
    return pairs[np.argsort(tie_breakers - (counts << 24), kind="stable")], min_count


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return positions of local rank minima, taking every other one in a run of identical pairs."""
    is_selected = ranks != PairTable.MISSING
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    is_selected[_alternate_run_positions(is_selected[1:] & is_selected[:-1])] = False
    return np.flatnonzero(is_selected)


def _alternate_run_positions(same_as_next: np.ndarray) -> np.ndarray:
    """Return every second position (2nd, 4th, ...) in each run of identical pairs."""
    repeat_pos = np.flatnonzero(same_as_next) + 1
    run_starts = find_run_starts(repeat_pos - np.arange(len(repeat_pos)))
    return repeat_pos[
        concat_ranges(0, np.diff(run_starts, append=len(repeat_pos))) % 2 == 0
    ]
