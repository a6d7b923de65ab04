"""Bounded edit distance. Spark's ``levenshtein`` takes time quadratic in the text length even with a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np

from cartcast.llm.arrays import code_points, expand_ranges, offsets

_MIN_COLUMNS, _MAX_COLUMNS = 16, 1024

_ANCHOR_CHARS = 12

# A chunk's bitmask fills one machine word. Chunks are searched in vectorized batches while enough pairs remain to
# justify the overhead.
_CHUNK_CHARS = 64
_CHUNKS_PER_BATCH = 8192
_MIN_PAIRS = 16

# First chunk index of each pass. A pass takes every fourth chunk, so it spans the text wherever a shared passage is.
_PASSES = (2, 0, 3, 1)


def edit_distance(
    text: str, other: str, limit: int, expect_few: bool = True
) -> int | None:
    """Return the Levenshtein distance between two texts, or None if it exceeds ``limit``.

    ``expect_few`` only affects performance: it tries Ukkonen's algorithm first, which is fast for long, similar texts.
    """
    if abs(len(text) - len(other)) > limit:
        return None
    prefix_len = _match_end(text, other, 0, 0)
    shorter, longer = sorted((text[prefix_len:], other[prefix_len:]), key=len)
    distance = (
        _ukkonen_distance(longer, shorter, min(limit, isqrt(len(shorter)) // 16))
        if expect_few
        else None
    )
    return _myers_distance(longer, shorter, limit) if distance is None else distance


def is_within_distance(text: str, other: str, limit: int) -> bool:
    """Check whether the edit distance is at most ``limit``, trying a greedy alignment first as a cheap upper bound."""
    return (
        _aligns_greedily(text, other, limit)
        or edit_distance(text, other, limit, expect_few=False) is not None
    )


def lower_bound_exceeds_limit(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Flag pairs whose edit distance lower bound exceeds their limit. ``left`` and ``right`` index into ``texts``.

    An alignment within the limit can only shift each chunk within a bounded window, and each chunk costs at least as
    much as its best match in that window. A pair within its limit is therefore never flagged.
    """
    lower_bounds = np.zeros(len(left), np.int64)
    text_offsets = offsets([len(text) for text in texts])
    symbols = code_points("".join(texts)).astype(np.uint8)
    lengths = np.diff(text_offsets)
    window_starts = text_offsets[right] - (limits + lengths[left] - lengths[right]) // 2
    stride = len(_PASSES) * _CHUNK_CHARS
    for first_chunk in _PASSES:
        if len(active := np.flatnonzero(lower_bounds <= limits)) < _MIN_PAIRS:
            break
        chunk_idx, pair_idx = expand_ranges(
            np.zeros_like(active),
            -((first_chunk * _CHUNK_CHARS - lengths[left[active]]) // stride),
        )
        for start in range(0, len(pair_idx), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pairs = active[pair_idx[batch]]
            positions = first_chunk * _CHUNK_CHARS + chunk_idx[batch] * stride
            chunks = (
                text_offsets[left[pairs]] + positions,
                text_offsets[left[pairs] + 1],
            )
            windows = (
                window_starts[pairs] + positions,
                _CHUNK_CHARS + limits[pairs].max(),
            )
            np.add.at(
                lower_bounds, pairs, _min_chunk_distances(symbols, *chunks, *windows)
            )
    return lower_bounds > limits


def _min_chunk_distances(
    symbols: np.ndarray,
    starts: np.ndarray,
    text_ends: np.ndarray,
    window_starts: np.ndarray,
    window_chars: int,
) -> np.ndarray:
    """Return each chunk's minimum edit distance to a substring of its window. Positions past its text are wildcards."""
    starts, first_idx, inverse = np.unique(
        starts, return_index=True, return_inverse=True
    )
    char_masks = np.zeros((len(starts), 256), np.uint64)
    positions = starts[:, None] + np.arange(_CHUNK_CHARS)
    bits = 1 << np.arange(_CHUNK_CHARS, dtype=np.uint64)
    np.bitwise_or.at(
        char_masks,
        (np.arange(len(starts))[:, None], symbols.take(positions, mode="clip")),
        bits,
    )
    char_masks |= ((positions >= text_ends[first_idx, None]) * bits).sum(
        axis=1, keepdims=True
    )

    row_offsets = inverse * char_masks.shape[1]
    v_neg = np.zeros(len(inverse), np.uint64)
    v_pos = ~v_neg
    n_edits = v_neg + _CHUNK_CHARS
    min_edits = v_neg + _CHUNK_CHARS
    for column in range(window_chars):
        matches = char_masks.take(
            row_offsets + symbols.take(window_starts + column, mode="clip")
        )
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        n_edits += (h_pos >> _CHUNK_CHARS - 1) - (h_neg >> _CHUNK_CHARS - 1)
        np.minimum(min_edits, n_edits, out=min_edits)
        h_pos <<= 1
        v_pos = h_neg << 1 | ~(diag_zero | h_pos)
        v_neg = h_pos & diag_zero
    return min_edits.astype(np.int64)


def _aligns_greedily(text: str, other: str, limit: int) -> bool:
    """Check whether rewriting the span from each mismatch to the next shared anchor totals at most ``limit`` edits."""
    pos = diagonal = 0
    while limit >= 0:
        pos = _match_end(text, other, pos, diagonal)
        other_pos = pos + diagonal
        for skip in range(
            0,
            min(limit + _ANCHOR_CHARS, len(text) - pos - _ANCHOR_CHARS + 1),
            _ANCHOR_CHARS // 2,
        ):
            anchor = text[pos + skip : pos + skip + _ANCHOR_CHARS]
            if (
                other_skip := other.find(
                    anchor, other_pos, other_pos + 4 * (skip + _ANCHOR_CHARS)
                )
                - other_pos
            ) >= 0:
                break
        else:
            return max(len(text) - pos, len(other) - other_pos) <= limit
        while (
            skip
            and other_skip
            and text[pos + skip - 1] == other[other_pos + other_skip - 1]
        ):
            skip, other_skip = skip - 1, other_skip - 1
        pos = pos + skip
        diagonal = diagonal + other_skip - skip
        limit = limit - max(skip, other_skip)
    return False


def _myers_distance(longer: str, shorter: str, limit: int) -> int | None:
    """Compute the bounded edit distance, encoding each DP column as bit vectors of vertical deltas (Myers, 1999).

    Each block of columns is restricted to the band of rows that a path of at most ``limit`` edits can cross.
    """
    n_edits = length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    end = top = bottom = top_score = v_pos = v_neg = 0

    def score_at_row(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_score
            + (v_pos & prefix_mask).bit_count()
            - (v_neg & prefix_mask).bit_count()
        )

    while (start := end) < len(shorter):
        # Block setup is expensive, so make each block long enough for unrelated texts to exhaust the remaining edits.
        n_columns = min(
            max(3 * (limit - n_edits) // 2, start // 4, _MIN_COLUMNS), _MAX_COLUMNS
        )
        chars = shorter[start : start + n_columns]
        end = start + len(chars)
        new_top = max(start - slack, 0)
        new_bottom = min(end + length_diff + slack, len(longer))
        keep_mask = (1 << (bottom - new_top)) - 1
        band_mask = (1 << (new_bottom - new_top)) - 1
        top_score = score_at_row(new_top) + len(chars)
        v_pos, v_neg = (v_pos >> (new_top - top)) & keep_mask | (
            band_mask ^ keep_mask
        ), (v_neg >> (new_top - top)) & keep_mask
        top, bottom = new_top, new_bottom
        for matches in map(_char_bitmasks(chars, longer[top:bottom]).get, chars):
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = (v_neg | ((diag_zero | v_pos) ^ band_mask)) << 1 | 1
            v_pos = (v_pos & diag_zero) << 1 | ((diag_zero | h_pos) ^ band_mask)
            v_neg = h_pos & diag_zero
        # Scores never decrease along the diagonal that ends in the last cell, so it is safe to exit early.
        if (n_edits := score_at_row(end + length_diff)) > limit:
            return None
    return n_edits


def _char_bitmasks(chars: str, text: str) -> dict[str, int]:
    """Map each character in ``chars`` to a bitmask of its positions in ``text``."""
    unique_chars = "".join(set(chars))
    bits = np.packbits(
        code_points(unique_chars)[:, None] == code_points(text),
        axis=1,
        bitorder="little",
    )
    rows = bits.view(f"V{bits.shape[1]}").ravel().tolist()
    return {
        char: int.from_bytes(row, "little") for char, row in zip(unique_chars, rows)
    }


def _ukkonen_distance(text: str, other: str, limit: int) -> int | None:
    """Compute the bounded edit distance from the furthest ``text`` position reached per diagonal (Ukkonen, 1985)."""
    final_diagonal = len(other) - len(text)
    if abs(final_diagonal) > limit:
        return None
    furthest = {0: _match_end(text, other, 0, 0)}
    for n_edits in range(limit + 1):
        if furthest.get(final_diagonal) == len(text):
            return n_edits
        starts: dict[int, int] = {}
        for diagonal, pos in furthest.items():
            for next_diagonal, start in (
                (diagonal - 1, pos + 1),
                (diagonal, pos + 1),
                (diagonal + 1, pos),
            ):
                if start <= len(text) and start + next_diagonal <= len(other):
                    starts[next_diagonal] = max(start, starts.get(next_diagonal, 0))
        furthest = {
            diagonal: _match_end(text, other, start, diagonal)
            for diagonal, start in starts.items()
        }
    return None


def _match_end(text: str, other: str, pos: int, diagonal: int) -> int:
    """Find the first position at or after ``pos`` where the texts differ or either ends, using galloping search."""
    end = min(len(text), len(other) - diagonal)
    step = 1
    while step:
        if (
            pos + step <= end
            and text[pos : pos + step] == other[pos + diagonal : pos + diagonal + step]
        ):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos
