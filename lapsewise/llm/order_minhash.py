"""Order MinHash text sketches (Marçais et al., 2019) and edit-distance verification of candidates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lapsewise.llm.batches import lengths_to_offsets
from lapsewise.llm.words import ngram_hashes, random_uint64, splitmix64_hash

_MAX_CELLS_PER_BATCH = 1 << 18
_LOOK_AHEAD = np.arange(64)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    positions = np.arange(len(shingles))
    is_first = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    occurrence_idx = np.empty_like(shingles)
    occurrence_idx[order] = positions - np.maximum.accumulate(positions * is_first)
    return splitmix64_hash(shingles + occurrence_idx)


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether two sequences of non-negative integers are at most ``max_edits`` edits apart.

    Uses Ukkonen's (1985) banded alignment. For each edit count it tracks the furthest row reached
    on each diagonal, skipping diagonals that can no longer reach the end. Memory is linear in the
    band width.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    row_limits = np.minimum(len(left), len(right) - diagonals)
    furthest_rows = np.where(diagonals == 0, -1, -2 * max_edits - 2)
    left = np.append(left, -1)
    right = np.append(right, -2)
    for edits in range(max_edits + 1):
        low = (
            max(-edits, target_diagonal - max_edits + edits, 1 - len(left))
            + max_edits
            + 1
        )
        high = (
            min(edits, target_diagonal + max_edits - edits, len(right) - 1)
            + max_edits
            + 2
        )
        rows = (
            np.maximum(furthest_rows[low:high], furthest_rows[low + 1 : high + 1]) + 1
        )
        rows = np.minimum(
            np.maximum(rows, furthest_rows[low - 1 : high - 1]), row_limits[low:high]
        )
        band = diagonals[low:high]
        active = np.flatnonzero(left[rows] == right[rows + band])
        while len(active):
            left_idx = rows[active, None] + _LOOK_AHEAD
            right_idx = left_idx + band[active, None]
            matches = left.take(left_idx, mode="clip") == right.take(
                right_idx, mode="clip"
            )
            all_match = matches.all(axis=1)
            rows[active] += matches.argmin(axis=1) + all_match * len(_LOOK_AHEAD)
            active = active[all_match]
        furthest_rows[low:high] = rows
        if furthest_rows[target_diagonal + max_edits + 1] == len(left) - 1:
            return True
    return False


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection by edit similarity between sequences of word shingles.

    Texts are near duplicates if ``1 - edit distance / longer length`` is at least ``similarity``.
    A text with fewer than ``shingle_words`` words is a single shingle.

    A sketch consists of the ``picks`` occurrence-labelled shingles with the smallest hashes, in
    text order. At similarity 0.8 two texts share at least two thirds of their shingles, so a
    three-shingle sketch collides about 30% of the time, and the false negative rate with 32
    ``sketches`` is about 1 in 75,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 3
    sketches: int = 32
    seed: int = 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return random_uint64(self.sketches, self.seed) | 1

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute a text's shingle hashes from its word hashes."""
        if len(word_hashes) < self.shingle_words:
            word_hashes = np.pad(
                word_hashes, (0, self.shingle_words - len(word_hashes))
            )
        return ngram_hashes(word_hashes, self.shingle_words)

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return one hash per sketch, each seeded differently to keep a text's sketches distinct."""
        labelled = label_occurrences(self.shingles(word_hashes))
        positions = np.empty((self.sketches, self.picks), np.int64)
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(labelled))
        for start in range(0, self.sketches, batch_size):
            batch = slice(start, start + batch_size)
            hashes = self._multipliers[batch, None] * labelled
            for pick in range(self.picks):
                positions[batch, pick] = min_idx = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_idx] = np.iinfo(np.uint64).max
        positions.sort(axis=1)
        sketches = self._multipliers
        for shingles in labelled[positions].T:
            sketches = splitmix64_hash(sketches + shingles)
        return sketches

    def merge_classes(
        self, cluster_ids: Sequence[int], hashed_docs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Merge the clusters of near duplicates in a small block and return each text's cluster id.

        A merged cluster takes the smallest id. A pair is aligned only if its clusters still differ
        and it shares enough shingles for the alignment to succeed.
        """
        merged_ids = np.array(cluster_ids, np.int64)
        shingles = [self.shingles(word_hashes) for word_hashes in hashed_docs]
        lengths = np.array(list(map(len, shingles)))
        offsets = lengths_to_offsets(lengths)
        labelled = np.concatenate(list(map(label_occurrences, shingles)))
        unique_shingles, shingle_ids = np.unique(labelled, return_inverse=True)
        in_current_doc = np.zeros(len(unique_shingles), np.int32)
        symbols = [(hashes >> 1).view(np.int64) for hashes in shingles]

        for i in range(1, len(hashed_docs)):
            if (merged_ids[:i] == merged_ids[i]).all():
                continue
            current_shingle_ids = shingle_ids[offsets[i] : offsets[i + 1]]
            in_current_doc[current_shingle_ids] = 1
            shared_counts = np.add.reduceat(
                in_current_doc.take(shingle_ids[: offsets[i]]), offsets[:i]
            )
            in_current_doc[current_shingle_ids] = 0
            max_lengths = np.maximum(lengths[:i], lengths[i])
            max_edits = ((1 - self.similarity) * max_lengths + 1e-6).astype(np.int64)
            slack = max_edits - (max_lengths - shared_counts)
            for j in np.argsort(-slack)[: np.count_nonzero(slack >= 0)].tolist():
                low, high = sorted((merged_ids[i], merged_ids[j]))
                if low != high and within_edit_distance(
                    symbols[i], symbols[j], int(max_edits[j])
                ):
                    merged_ids[merged_ids == high] = low
        return merged_ids
