"""Batched byte-pair encoding with seeded dropout (BPE-dropout, Provilkov et al., 2020).

Text is first split into characters. A priority queue holds every adjacent pair that merges into a
vocabulary piece, ordered by highest score and then leftmost position. A dequeued merge may be
dropped, based on a hash of the text's key, the position and the piece; otherwise it is applied, and
the candidate merges with its new neighbours are enqueued.

No merge can span two characters that are never adjacent in any piece, so text splits into
independent runs (mostly words), each with its own queue. NumPy processes short runs in lockstep.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tillroll.llm.batches import to_code_points, hash_pairs

# Sentinel for an out-of-vocabulary character or an adjacent pair that cannot be merged.
NO_PIECE = -1
_ABSORBED = -2
# Runs are bucketed by these maximum lengths for vectorised merging. Each step scans a run's entire
# queue, so longer runs are faster with a heap each.
_RUN_WIDTHS = (4, 8, 16, 64, 256)
_NO_MERGE_CANDIDATE = np.iinfo(np.int32).max


class MergeTable:
    """Merge lookup for a vocabulary. Arrays indexed by piece id end with an entry for NO_PIECE."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores) + 1
        self.ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], 0
        )
        self.lengths = np.ones(self._size, np.int64)
        self.lengths[list(pieces.values())] = list(map(len, pieces))
        char_pieces = {
            ord(text): piece for text, piece in pieces.items() if len(text) == 1
        }
        self._by_character = np.full(max(char_pieces) + 2, NO_PIECE)
        self._by_character[list(char_pieces)] = list(char_pieces.values())

        splits = {pair: NO_PIECE for text in pieces for pair in pairwise(text)}
        for text, piece in pieces.items():
            splits.update({(text[:i], text[i:]): piece for i in range(1, len(text))})
        self._merges = {
            pieces[left] * self._size + pieces[right]: piece
            for (left, right), piece in splits.items()
            if left in pieces and right in pieces
        }
        self._pairs = pd.Index(list(self._merges))
        self._results = np.array([*self._merges.values(), NO_PIECE])

    def characters(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id for each code point."""
        return self._by_character.take(code_points, mode="clip")

    def merge(self, left: int, right: int) -> int:
        """Return the merged piece id for an adjacent pair, or NO_PIECE."""
        return self._merges.get(left * self._size + right, NO_PIECE)

    def merge_all(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merged id and, for character pairs, whether any piece contains it."""
        indices = self._pairs.get_indexer(left * self._size + right)
        return self._results[indices], indices >= 0


def segment(
    table: MergeTable, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise texts into flat arrays of each piece's id, first code point and row index."""
    code_points, offsets = to_code_points(texts)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    symbols = table.characters(code_points)
    candidates, is_joinable = table.merge_all(symbols, np.roll(symbols, -1))
    is_boundary = np.append(True, ~is_joinable)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts, lengths = bounds[:-1], np.diff(bounds)
    # Adding a batch position to a run key gives the text's key plus the position within the text.
    run_keys = (keys.view(np.uint64) - offsets[:-1].astype(np.uint64))[rows[starts]]

    for prev_width, width in pairwise((1, *_RUN_WIDTHS)):
        runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        spans = starts[runs], bounds[runs + 1]
        _merge_vectorised(
            table, symbols, candidates, *spans, run_keys[runs], width, dropout
        )
    for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
        run_symbols = symbols[starts[run] : bounds[run + 1]]
        run_symbols[:] = _merge_by_heap(
            table, run_symbols.tolist(), int(run_keys[run]) + int(starts[run]), dropout
        )
    piece_starts = np.flatnonzero(symbols != _ABSORBED)
    return symbols[piece_starts], code_points[piece_starts], rows[piece_starts]


def is_merge_dropped(
    position_key: np.ndarray | int, piece: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Return whether dropout skips a merge at a position. Accepts integers or unsigned arrays."""
    return hash_pairs(position_key, piece) >> 32 < int(dropout * 2**32)


def _merge_vectorised(
    table: MergeTable,
    symbols: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    width: int,
    dropout: float,
) -> None:
    """Apply merges in place to a batch of runs.

    ``candidates`` holds the piece formed by merging each symbol with the next. Each run's priority
    queue is a matrix column with one entry per position.
    """

    def get_priorities(pieces: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.where(
            pieces == NO_PIECE,
            _NO_MERGE_CANDIDATE,
            table.ranks[pieces] * width + offset,
        )

    def enqueue_merges(runs: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        candidates[left] = pieces = table.merge_all(symbols[left], symbols[right])[0]
        offset = left - starts[runs]
        queues[offset, runs] = get_priorities(pieces, offset)

    queues = np.full((width, len(starts)), _NO_MERGE_CANDIDATE, np.int32)
    for offset in range((ends - starts).max(initial=0) - 1):
        runs = np.flatnonzero(starts + (offset + 1) < ends)
        queues[offset, runs] = get_priorities(candidates[starts[runs] + offset], offset)
    prev_pos = np.arange(-1, len(symbols))
    while True:
        best = queues.min(axis=0)
        runs = np.flatnonzero(best != _NO_MERGE_CANDIDATE)
        if not len(runs):
            return
        offset = best[runs] & (width - 1)
        queues[offset, runs] = _NO_MERGE_CANDIDATE
        left = starts[runs] + offset
        pieces = candidates[left]
        is_dropped = is_merge_dropped(
            keys[runs] + left.view(np.uint64), pieces.view(np.uint64), dropout
        )
        accepted = np.flatnonzero(~is_dropped)
        runs, left, pieces = runs[accepted], left[accepted], pieces[accepted]

        run_starts, right = starts[runs], left + table.lengths[symbols[left]]
        merge_ends = left + table.lengths[pieces]
        symbols[left], symbols[right], prev_pos[merge_ends] = pieces, _ABSORBED, left
        queues[right - run_starts, runs] = _NO_MERGE_CANDIDATE
        interior = np.flatnonzero(left > run_starts)
        enqueue_merges(runs[interior], prev_pos[left[interior]], left[interior])
        interior = np.flatnonzero(merge_ends < ends[runs])
        enqueue_merges(runs[interior], left[interior], merge_ends[interior])


def _merge_by_heap(
    table: MergeTable, symbols: list[int], key: int, dropout: float
) -> list[int]:
    """Apply merges to a single long run, using a heap as the priority queue."""
    heap: list[tuple[int, int, int, int, int]] = []
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))

    def enqueue_merge(left: int, right: int) -> None:
        if left >= 0 and right < len(symbols):
            piece = table.merge(symbols[left], symbols[right])
            if piece != NO_PIECE:
                rank = int(table.ranks[piece])
                heapq.heappush(heap, (rank, left, right, next_pos[right], piece))

    for left in range(len(symbols)):
        enqueue_merge(left, left + 1)
    while heap:
        _, left, right, merge_end, piece = heapq.heappop(heap)
        is_stale = (
            _ABSORBED in (symbols[left], symbols[right]) or next_pos[right] != merge_end
        )
        if not is_stale and not is_merge_dropped(key + left, piece, dropout):
            symbols[left], symbols[right] = piece, _ABSORBED
            next_pos[left], prev_pos[merge_end] = merge_end, left
            enqueue_merge(prev_pos[left], left)
            enqueue_merge(left, merge_end)
    return symbols
