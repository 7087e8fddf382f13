"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard of token ids.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This
implementation replaces many pairs per pass: every occurrence of a frequent pair that does not
overlap an occurrence of a more frequent one. Passes repeat until no frequent pair remains.

Any pair that later forms across the boundary inside a rare pair is at least as rare. Those
boundaries are pruned permanently, so each pass scans only pairs that can still be replaced.
"""

from dataclasses import dataclass

import numpy as np

from landtally.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, ranges, mix64

_SLOTS_PER_PAIR = 16


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of symbols, where symbols below ``terminals`` are token ids.

    Symbol ``terminals + i`` represents the pair ``rules[i]``, whose symbols are both smaller than
    it, and fully expands to ``lengths[i]`` token ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self) -> np.ndarray:
        """Decompress all ids, expanding each symbol once and copying it to every occurrence."""
        lengths = self._symbol_lengths()
        expansions = self._spell_out(np.arange(len(lengths)))
        return expansions[
            ranges(sizes_to_offsets(lengths)[self.sequence], lengths[self.sequence])
        ]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the symbols that cover the range."""
        offsets = sizes_to_offsets(self._symbol_lengths()[self.sequence])
        first = np.searchsorted(offsets, start, side="right") - 1
        ids = self._spell_out(self.sequence[first : np.searchsorted(offsets, stop)])
        return ids[start - offsets[first] : stop - offsets[first]]

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    def _spell_out(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols top-down, using the stored lengths to locate each rule's right child."""
        lengths = self._symbol_lengths()
        offsets = sizes_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < self.terminals
            ids[positions[is_terminal]] = symbols[is_terminal]
            left, right = self.rules[
                symbols[~is_terminal].astype(np.int64) - self.terminals
            ].T
            positions = positions[~is_terminal]
            symbols = np.append(left, right)
            positions = np.append(positions, positions + lengths[left])
        return ids


def compress(ids: np.ndarray, min_uses: int) -> Grammar:
    """Compress ``ids`` into a grammar in which every rule replaced at least ``min_uses`` pairs.

    No remaining pair has ``min_uses`` or more non-overlapping occurrences.
    """
    sequence = ids.astype(np.uint32)
    terminals = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(terminals, np.uint32)
    # A symbol is stored at the position of its first id. Active pairs track a start and two symbols.
    keep_mask = np.ones(len(sequence), bool)
    lefts, rights = sequence[:-1].copy(), sequence[1:].copy()
    starts = np.arange(len(lefts), dtype=np.uint32)
    # True where a pair's left symbol is also the right symbol of the previous active pair.
    linked = starts > 0
    while len(starts):
        ranks, rank_codes, is_active = _rank_pairs(
            lefts, rights, linked, len(lengths), min_uses
        )
        selected, rule_ids, is_rule = _choose_pairs(
            ranks, linked, len(rank_codes), min_uses
        )
        new_rules = np.column_stack(
            np.divmod(rank_codes[is_rule], len(lengths))
        ).astype(np.uint32)
        positions = starts[selected]
        symbols = len(lengths) + rule_ids
        sequence[positions] = symbols
        keep_mask[positions + lengths[lefts[selected]]] = False

        has_previous = linked[selected]
        has_next = np.append(linked, False)[selected + 1]
        rights[selected[has_previous] - 1] = symbols[has_previous]
        next_pairs = selected[has_next] + 1
        lefts[next_pairs], starts[next_pairs] = symbols[has_next], positions[has_next]
        linked[1:] &= is_active[:-1]
        linked[next_pairs] = linked[next_pairs - 1]
        is_active[selected] = False
        active = np.flatnonzero(is_active)
        starts, lefts, rights, linked = (
            x.take(active) for x in (starts, lefts, rights, linked)
        )

        rules = np.concatenate([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32))
    return Grammar(terminals, rules, lengths[terminals:], sequence[keep_mask])


def _rank_pairs(
    lefts: np.ndarray,
    rights: np.ndarray,
    linked: np.ndarray,
    n_symbols: int,
    min_uses: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's rank in this pass, the pair code per rank, and a frequent-pair mask."""
    code_type = np.uint32 if n_symbols <= 1 << 16 else np.uint64
    codes = np.multiply(lefts, n_symbols, dtype=code_type) + rights
    # In a run of one symbol, every second pair overlaps the previous one and is not counted.
    repeats = np.flatnonzero((codes[1:] == codes[:-1]) & linked[1:]) + 1
    run_starts = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
    overlapping = repeats[(repeats - run_starts) % 2 == 0]

    distinct, counts = np.unique(np.delete(codes, overlapping), return_counts=True)
    frequent = np.flatnonzero(counts >= min_uses)
    distinct = distinct[frequent]
    counts = counts[frequent]
    # Rare pairs share rank 0 and the most frequent pair ranks highest. Break ties by hash;
    # otherwise a repeated run of ascending ids would shrink by only one pair per pass.
    rank_codes = np.pad(
        distinct[np.lexsort((mix64(distinct.astype(np.uint64)), counts))], (1, 0)
    )
    ranks = _lookup_ranks(codes, rank_codes)
    is_frequent = ranks > 0
    ranks[overlapping] = 0
    return ranks, rank_codes, is_frequent


def _choose_pairs(
    ranks: np.ndarray, linked: np.ndarray, n_ranks: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs to replace in this pass, their rule ids, and which ranks become rules.

    The most frequent pair always outranks its neighbours, so a pass creates at least one rule
    whenever any pair is frequent.
    """
    is_local_max = ranks > 0
    is_local_max[1:] &= (ranks[1:] > ranks[:-1]) | ~linked[1:]
    is_local_max[:-1] &= (ranks[:-1] > ranks[1:]) | ~linked[1:]
    candidates = np.flatnonzero(is_local_max)
    candidate_ranks = ranks.take(candidates).astype(np.intp)

    is_rule = np.bincount(candidate_ranks, minlength=n_ranks) >= min_uses
    replaced = is_rule.take(candidate_ranks)
    return (
        candidates[replaced],
        (np.cumsum(is_rule) - 1).take(candidate_ranks[replaced]),
        is_rule,
    )


def _lookup_ranks(codes: np.ndarray, rank_codes: np.ndarray) -> np.ndarray:
    """Return each code's rank, or 0 if unranked. Hash collisions fall back to binary search."""
    bits = 8 * codes.itemsize
    multiplier = int(GOLDEN_GAMMA) >> (64 - bits)
    slot_bits = (_SLOTS_PER_PAIR * len(rank_codes)).bit_length()
    collision_marker = len(rank_codes)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * multiplier >> (bits - slot_bits)

    table = np.zeros(1 << slot_bits, np.min_scalar_type(collision_marker))
    slots = hash_to_slots(rank_codes[1:])
    rank_values = np.arange(1, len(rank_codes))
    table[slots] = rank_values
    table[slots[table[slots] != rank_values]] = collision_marker
    ranks = table.take(hash_to_slots(codes))

    collided = np.flatnonzero(ranks == collision_marker)
    order = np.argsort(rank_codes[1:]) + 1
    ranks[collided] = order.take(
        np.searchsorted(rank_codes[order], codes[collided]), mode="clip"
    )
    return ranks * (rank_codes.take(ranks) == codes)
