"""Exact byte-pair encoding (BPE) using dynamic programming over prefixes instead of applying merges.

Two tokens are *compatible* if their concatenation encodes to exactly those two tokens. A token sequence is a valid
encoding if and only if all adjacent pairs are compatible. Each prefix therefore has a unique last token: the one
ending there that is compatible with the last token of the preceding prefix (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

# Maximum number of cached automaton transitions and compatibility checks before the cache is cleared.
_MAX_CACHE_SIZE = 1_000_000

# Code point offset that distinguishes an end-of-word character from the same character inside a word.
_WORD_END_SHIFT = 0x1000

# Sentinel for the last token of the empty prefix. Any token may follow it.
_NO_TOKEN = -1


@dataclass(slots=True)
class _State:
    """Automaton state for the longest ``suffix`` of the consumed input that is a prefix of some token.

    ``matches`` lists the tokens ending here, longest first, each with its negated length and a compatibility
    cache keyed by the preceding token.
    """

    suffix: str
    matches: list[tuple[int, int, dict[int, bool]]]
    steps: dict[str, _State] = field(default_factory=dict)


class PrefixEncoder:
    """BPE encoder for text pieces in the vocabulary's byte alphabet. ``merges`` must be ordered by rank.

    The suffix automaton is built lazily during encoding.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word: str = "",
    ) -> None:
        self._end_shift = _WORD_END_SHIFT if end_of_word else 0
        id_to_text = {ids[char]: char for char in ids if len(char) == 1}
        id_to_text |= {
            ids[char + end_of_word]: chr(ord(char) + self._end_shift)
            for char in id_to_text.values()
        }
        self._origin = dict.fromkeys(id_to_text, (-1, None, None))
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, (first, second) in enumerate(merges):
            left, right, token = ids[first], ids[second], ids[first + second]
            # A token whose own text encodes differently can never be emitted.
            if (
                token not in id_to_text
                and left in id_to_text
                and right in id_to_text
                and self._are_compatible(left, right)
            ):
                id_to_text[token] = id_to_text[left] + id_to_text[right]
                self._origin[token] = rank, left, right
            self._ranks.setdefault((left, right), rank)
        self._tokens = {text: token for token, text in id_to_text.items()}
        self._lengths = {token: len(text) for token, text in id_to_text.items()}
        self._openings = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        self._forget()

    def encode(self, piece: str) -> list[int]:
        if self._n_remembered > _MAX_CACHE_SIZE:
            self._forget()
        state, last_tokens = self._states[""], [_NO_TOKEN]
        for char in piece[:-1] + chr(ord(piece[-1]) + self._end_shift):
            state = state.steps.get(char) or self._step(state, char)
            for token, offset, cache in state.matches:
                is_compatible = cache.get(last_tokens[offset])
                if is_compatible is None:
                    is_compatible = cache[last_tokens[offset]] = self._are_compatible(
                        last_tokens[offset], token
                    )
                    self._n_remembered += 1
                if is_compatible:
                    last_tokens.append(token)
                    break
        tokens, end = [], len(piece)
        while end:
            tokens.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        return tokens[::-1]

    def _forget(self) -> None:
        self._states = {"": _State("", [])}
        self._may_follow: dict[int, dict[int, bool]] = defaultdict(
            lambda: {_NO_TOKEN: True}
        )
        self._n_remembered = 0

    def _step(self, state: _State, char: str) -> _State:
        if char not in self._tokens:
            raise ValueError(f"the vocabulary lacks the byte {char!r}")
        suffix = state.suffix + char
        while suffix not in self._openings:
            suffix = suffix[1:]
        if suffix not in self._states:
            candidates = (
                self._tokens.get(suffix[start:]) for start in range(len(suffix))
            )
            tokens = [token for token in candidates if token is not None]
            self._states[suffix] = _State(
                suffix, [(t, -self._lengths[t], self._may_follow[t]) for t in tokens]
            )
        state.steps[char] = self._states[suffix]
        self._n_remembered += 1
        return state.steps[char]

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, and check that no merge across it would apply earlier."""
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so a merge across the boundary wins a tie with this one.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False
