"""Word shingles of texts as sets of 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np

from daypulse.llm.hashing import RollingHash, mixed

PIECE = 1 << 20  # bytes of a long text handled at once
# Space, tab, line feed, vertical tab, form feed and carriage return part words.
PARTS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = np.uint64(0xD1342543DE82EF95)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word of ``text`` in order, with A-Z in lower case."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    found, begin = [np.zeros(0, np.uint64)], 0
    while begin < len(data):
        end = begin + PIECE
        # A piece ends behind a word; one longer than a piece is hashed whole.
        while end < len(data) and not PARTS[data[end]]:
            end += 1
        inside = np.concatenate([[False], ~PARTS[data[begin:end]], [False]])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        found.append(RollingHash(data[begin:end]).spans(turns[::2], turns[1::2]))
        begin = end
    return np.concatenate(found)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct shingles of ``words`` words; a shorter text is one shingle, a text without words none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * STEP + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mixed(total))


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """A row of ``slots`` values per set; two rows agree in a slot as often as their sets overlap.

    ``slots`` is prime. Each element visits all slots in an order of its own and
    leaves a value that grows with the rank of the visit. Once every slot of a set is
    filled, later ranks can't lower any value and the set is done. Sets are not empty.
    """
    values = np.full(len(sets) * slots, np.iinfo(np.uint64).max)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    first = (mixed(elements + STEP) % np.uint64(slots)).astype(np.int64)
    stride = (mixed(elements ^ STEP) % np.uint64(slots - 1)).astype(np.int64) + 1
    for rank in range(slots):
        drawn = mixed(elements + np.uint64((rank + 2) * int(STEP) % 2**64)) >> np.uint64(16) | np.uint64(rank << 48)
        np.minimum.at(values, owner * slots + (first + rank * stride) % slots, drawn)
        open_sets = (values.reshape(-1, slots) == np.iinfo(np.uint64).max).any(1)
        more = open_sets[owner]
        elements, owner, first, stride = elements[more], owner[more], first[more], stride[more]
        if not len(owner):
            break
    return values.reshape(-1, slots)
