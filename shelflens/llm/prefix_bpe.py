"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix of a word therefore has exactly one
possible last token: the one that ends there and is compatible with the last token of the preceding prefix. A suffix
automaton over the vocabulary enumerates the tokens that end at each position, longest first.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd

_NONE, _NEVER = -1, 2**62
# Larger than any token id, with well-mixed bits so that pair keys are evenly distributed in a hash table.
_PAIR_BASE = 2_654_435_761
_PAIR_CACHE_SIZE = 2**18


class SuffixAutomaton(NamedTuple):
    """Automaton that recognizes all token substrings (Blumer et al., 1985), stored as lists indexed by state."""

    moves: list[dict[int, int]]
    link: list[int]
    depth: list[int]

    def extend(self, state: int, symbol: int) -> int:
        """Extend the longest string of `state` with `symbol`, and return the state whose longest string is the result."""
        if symbol in self.moves[state]:
            return self._exact_move(state, symbol)
        new_state = self._add({}, 0, self.depth[state] + 1)
        while state != _NONE and symbol not in self.moves[state]:
            self.moves[state][symbol], state = new_state, self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exact_move(state, symbol)
        return new_state

    def _exact_move(self, state: int, symbol: int) -> int:
        """Follow a transition, first cloning the target state if it also represents longer strings."""
        target = self.moves[state][symbol]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self.link[target] = self._add(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        while state != _NONE and self.moves[state].get(symbol) == target:
            self.moves[state][symbol], state = clone, self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, depth: int) -> int:
        for table, value in zip(self, (transitions, link, depth)):
            table.append(value)
        return len(self.link) - 1


def compile_merges(
    symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> dict:
    """Build `PrefixEncoder` tables as plain data from base `symbols` and rank-ordered (left, right, merged) triples."""
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    merge_by_token = {}
    pair_rank = {}
    if len({merged for *_, merged in merges}) < len(merges):
        raise ValueError("each token must come from a single merge")
    for rank, (left, right, merged) in enumerate(merges):
        # Skip unreachable merges, whose text encodes to a different token sequence.
        if (
            left in token_symbols
            and right in token_symbols
            and _compatible(merge_by_token, pair_rank, left, right)
        ):
            token_symbols[merged], merge_by_token[merged] = token_symbols[
                left
            ] + token_symbols[right], (rank, left, right)
            pair_rank[left, right] = rank

    automaton = SuffixAutomaton([{}], [_NONE], [0])
    token_by_state = {}
    for token, sequence in token_symbols.items():
        state = 0
        for symbol in sequence:
            state = automaton.extend(state, symbol)
        token_by_state[state] = token

    suffix_match = [_NONE] * len(automaton.link)
    for state in sorted(range(1, len(suffix_match)), key=automaton.depth.__getitem__):
        suffix_match[state] = token_by_state.get(
            automaton.link[state], suffix_match[automaton.link[state]]
        )
    token_length, shorter_match = (
        [_NONE] * (max(token_symbols, default=0) + 1) for _ in range(2)
    )
    for state, token in token_by_state.items():
        token_length[token], shorter_match[token] = (
            len(token_symbols[token]),
            suffix_match[state],
        )
    longest_match = [
        token_by_state.get(state, token) for state, token in enumerate(suffix_match)
    ]
    return {
        "automaton": tuple(automaton),
        "matches": (longest_match, suffix_match, shorter_match, token_length),
        "merges": (merge_by_token, pair_rank),
    }


class PrefixEncoder:
    """Linear-time BPE encoder for words given as sequences of base symbol ids."""

    def __init__(self, tables: dict):
        self.automaton = tables["automaton"]
        self.matches = tables["matches"]
        merge_by_token, pair_rank = tables["merges"]
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: _compatible(merge_by_token, pair_rank, left, right)
        )

    def encode(self, symbols: Sequence[int]) -> list[int]:
        last_tokens = self.last_tokens(symbols)
        token_length = self.matches[-1]
        tokens, end = [], len(symbols)
        while end:
            tokens.append(last_tokens[end])
            end -= token_length[last_tokens[end]]
        return tokens[::-1]

    def last_tokens(self, symbols: Sequence[int]) -> list[int]:
        """Return a list where index n holds the last token in the encoding of the first n symbols."""
        (transitions, link, depth), (
            longest_match,
            suffix_match,
            shorter_match,
            token_length,
        ) = (self.automaton, self.matches)
        last_tokens = [_NONE]
        state = 0
        match_length = 0
        is_compatible = self.compatible
        for end, symbol in enumerate(symbols, 1):
            while symbol not in transitions[state]:
                state = link[state]
                match_length = depth[state]
            state = transitions[state][symbol]
            match_length = match_length + 1
            token = (
                longest_match[state]
                if match_length == depth[state]
                else suffix_match[state]
            )
            while token_length[token] < end and not is_compatible(
                last_tokens[end - token_length[token]], token
            ):
                token = shorter_match[token]
            last_tokens.append(token)
        return last_tokens


class VectorizedEncoder:
    """Vectorized `PrefixEncoder` that processes a batch of words one symbol position at a time."""

    def __init__(self, tables: dict):
        (transitions, link, depth), (merge_by_token, pair_rank) = (
            tables["automaton"],
            tables["merges"],
        )
        self.link = np.array(link)
        self.depth = np.array(depth)
        self.longest, self.below, self.shorter, self.length = map(
            np.array, tables["matches"]
        )
        self.move = _PairTable(
            (
                (state, *edge)
                for state, edges in enumerate(transitions)
                for edge in edges.items()
            ),
            _NONE,
        )
        self.rank = _PairTable(
            ((*pair, rank) for pair, rank in pair_rank.items()), _NEVER
        )
        merge_table = np.array(
            [
                merge_by_token.get(token, (_NONE,) * 3)
                for token in range(len(self.length))
            ]
        )
        self.made_at, self.left_part, self.right_part = merge_table.T.copy()

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets` in `symbols`. Return the tokens and the word offsets into them."""
        last_tokens = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(symbols), bool)
        start, end = offsets[:-1], offsets[1:]
        while (active := end > start).any():
            start, end = start[active], end[active]
            is_token_end[end - 1] = True
            end = end - self.length[last_tokens[end - 1]]
        return last_tokens[is_token_end], np.searchsorted(
            np.flatnonzero(is_token_end), offsets
        )

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each symbol, return the last token in the encoding of the word prefix that ends at that symbol."""
        last_tokens, pos, end, prefix_length = (
            np.empty(len(symbols), np.int32),
            offsets[:-1],
            offsets[1:],
            1,
        )
        state, match_length = np.zeros((2, len(pos)), np.int64)
        while (active := pos < end).any():
            pos, end, state, match_length = (
                values[active] for values in (pos, end, state, match_length)
            )
            target = self.move.get(state, symbols[pos])
            unmatched = np.flatnonzero(target == _NONE)
            while len(unmatched):
                state[unmatched] = self.link[state[unmatched]]
                match_length[unmatched] = self.depth[state[unmatched]]
                target[unmatched] = self.move.get(
                    state[unmatched], symbols[pos[unmatched]]
                )
                unmatched = unmatched[target[unmatched] == _NONE]
            state, match_length = target, match_length + 1
            token = np.where(
                match_length == self.depth[state],
                self.longest[state],
                self.below[state],
            )
            pending = np.arange(len(pos))
            while len(pending := pending[self.length[token[pending]] < prefix_length]):
                prev_token = last_tokens[pos[pending] - self.length[token[pending]]]
                pending = pending[~self._compatible(prev_token, token[pending])]
                token[pending] = self.shorter[token[pending]]
            last_tokens[pos] = token
            pos, prefix_length = pos + 1, prefix_length + 1
        return last_tokens

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_codes, unique_pairs = pd.factorize(_pair_keys(left, right))
        (left, right), pending = np.divmod(unique_pairs, _PAIR_BASE), np.arange(
            len(unique_pairs)
        )
        is_compatible, (left_limit, right_limit) = np.ones(
            len(unique_pairs), bool
        ), np.full((2, len(unique_pairs)), _NEVER)
        while len(pending):
            rank = self.rank.get(left, right)
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            would_merge = (rank < left_limit) & (rank <= right_limit)
            is_compatible[pending[would_merge]] = False
            split_right = right_rank >= left_rank
            active = ~would_merge & (np.maximum(left_rank, right_rank) != _NONE)
            left_limit = np.where(split_right, left_limit, left_rank)[active]
            right_limit = np.where(split_right, right_rank, right_limit)[active]
            left = np.where(split_right, left, self.right_part[left])[active]
            right = np.where(split_right, self.left_part[right], right)[active]
            pending = pending[active]
        return is_compatible[pair_codes]


class _PairTable:
    """Vectorized lookup table keyed by integer pairs, built from (first, second, value) rows."""

    def __init__(self, rows: Iterable[tuple[int, int, int]], default: int):
        first, second, values = np.fromiter(rows, np.dtype((np.int64, 3))).T
        self.keys = pd.Index(_pair_keys(first, second))
        self.values = np.append(values, default)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(_pair_keys(first, second))]


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) * _PAIR_BASE + second


def _compatible(merge_by_token: dict, pair_rank: dict, left: int, right: int) -> bool:
    """Return whether encoding the concatenated text of two tokens yields the same two tokens.

    Merges along the token boundary are undone in reverse order. No pair spanning the boundary may rank ahead of the
    first merge that consumes either of its tokens. Rank ties go to the leftmost pair.
    """
    left_limit = right_limit = inf
    while True:
        rank = pair_rank.get((left, right), inf)
        if rank < left_limit and rank <= right_limit:
            return False
        left_merge = merge_by_token.get(left)
        right_merge = merge_by_token.get(right)
        if right_merge and (not left_merge or right_merge[0] >= left_merge[0]):
            right_limit, right, _ = right_merge
        elif left_merge:
            left_limit, _, left = left_merge
        else:
            return True
