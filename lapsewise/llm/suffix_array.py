"""Suffix arrays by induced sorting (SA-IS) and permuted longest common prefix (PLCP) arrays.

SA-IS follows Nong, Zhang and Chan (2009); PLCP follows Kärkkäinen et al. (2009).
"""

import numpy as np

from lapsewise.llm.batches import lengths_to_offsets, segment_positions
from lapsewise.llm.words import sliding_uint64

_EMPTY = -1
_MIN_BLOCK_SIZE = 200


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the following suffix."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    is_ascending = text[changes] < text[changes + 1]
    return np.append(np.repeat(is_ascending, np.diff(changes, prepend=-1)), True)


def _enqueue(
    sa: np.ndarray, next_free: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Insert suffixes into the next free slots of their buckets, preserving input order."""
    by_bucket = np.argsort(buckets, kind="stable")
    buckets = buckets[by_bucket]
    bounds = np.flatnonzero(
        np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])
    )
    distinct_buckets = buckets[bounds[:-1]]
    counts = bounds[1:] - bounds[:-1]
    slots = np.repeat(next_free[distinct_buckets] - bounds[:-1], counts) + np.arange(
        len(buckets)
    )
    sa[slots] = suffixes[by_bucket]
    next_free[distinct_buckets] += counts


def _induced_sort_pass(
    sa: np.ndarray, next_free: np.ndarray, prev_bucket: np.ndarray
) -> None:
    """Scan ``sa`` and enqueue the predecessor of each suffix whose ``prev_bucket`` is set.

    Entries up to the next empty slot are final and are processed as one vectorized block. When
    suffixes induce their own neighbours, as in runs of one symbol, blocks are tiny and a scalar
    loop is faster.
    """
    sa_view, next_free_view, bucket_view = map(memoryview, (sa, next_free, prev_bucket))
    pos = block_size = 0
    while pos < len(sa):
        lookahead = sa[pos : pos + 2 * block_size + 8 * _MIN_BLOCK_SIZE]
        min_index = int(lookahead.argmin())
        block_size = min_index if lookahead[min_index] == _EMPTY else len(lookahead)
        if block_size >= _MIN_BLOCK_SIZE:
            inducing = lookahead[:block_size].compress(
                prev_bucket.take(lookahead[:block_size]) >= 0
            )
            if len(inducing):
                _enqueue(sa, next_free, prev_bucket.take(inducing), inducing - 1)
            pos += block_size
            continue
        for suffix in sa_view[pos : pos + _MIN_BLOCK_SIZE]:
            bucket = bucket_view[suffix]
            if bucket >= 0:
                sa_view[next_free_view[bucket]] = suffix - 1
                next_free_view[bucket] += 1
        pos += _MIN_BLOCK_SIZE


class _InducedSorter:
    """Induces the order of all suffixes from an ordering of the leftmost S-type (LMS) suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
        sub_buckets = 2 * text.astype(np.int64) + is_s_type
        sizes = np.bincount(sub_buckets, minlength=2 * int(text.max()) + 2)
        self._text = text
        self._bounds = lengths_to_offsets(sizes)
        self._is_smaller_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._larger_before = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self._smaller_before = np.insert(np.where(is_s_type, text, -1)[:-1], 0, -1)

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        # Suffix 0 has no predecessor, so it is a safe placeholder for slots the first pass skips.
        sa = np.where(self._is_smaller_slot, 0, _EMPTY)
        _enqueue(sa, self._bounds[1::2].copy(), self._text[lms_suffixes], lms_suffixes)
        _induced_sort_pass(sa, self._bounds[::2].copy(), self._larger_before)
        sa[1:][self._is_smaller_slot[1:]] = _EMPTY
        reversed_sa = sa[::-1].copy()
        _induced_sort_pass(
            reversed_sa, len(sa) - self._bounds[2::2], self._smaller_before
        )
        return reversed_sa[::-1]


def _name_substrings(
    text: np.ndarray, lms: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, so equal substrings share a name."""
    starts = lms[lms_order]
    lengths = np.diff(lms, append=lms[-1])[lms_order] + 1
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~differs)[1:]
    sizes = lengths[same_length]
    positions = np.repeat(starts[same_length], sizes) + segment_positions(sizes)
    prev_positions = positions + np.repeat(
        starts[same_length - 1] - starts[same_length], sizes
    )
    mismatches = np.flatnonzero(text.take(positions) != text.take(prev_positions))
    differs[
        same_length[np.searchsorted(np.cumsum(sizes), mismatches, side="right")]
    ] = True
    names = np.empty(len(lms), np.int32)
    names[lms_order] = np.cumsum(differs)
    return names


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more integers terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)
    induce = _InducedSorter(text, is_s_type)

    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms] = np.arange(len(lms))
    lms_order = lms_indices.take(induce(lms))
    lms_order = lms_order.compress(lms_order >= 0)
    names = _name_substrings(text, lms, lms_order)
    if names.max() + 1 < len(lms):
        lms_order = _sort_suffixes(names)
    return induce(lms[lms_order])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``sa``, in text order.

    Only irreducible values, where the two suffixes are preceded by different bytes, are computed by
    direct comparison. Every other value is one less than that of the previous position.
    """
    size = len(data)
    prev_suffix = np.full(size, size)
    prev_suffix[sa[1:]] = sa[:-1]
    prev_byte = np.append(np.int16(-1), data)
    prev_byte[size] = -2
    active = np.flatnonzero(prev_byte[:size] != prev_byte.take(prev_suffix))

    packed_bytes = sliding_uint64(data).copy()
    match_ends = np.zeros(size, np.int64)
    pos, prev_pos = active, prev_suffix[active]
    while len(active):
        diff_bits = packed_bytes.take(pos) ^ packed_bytes.take(prev_pos)
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[active] = pos + equal_bytes
        matching = np.flatnonzero(equal_bytes == 8)
        active = active[matching]
        pos = pos[matching] + 8
        prev_pos = prev_pos[matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
