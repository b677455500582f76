"""Words of many texts at once: one flat byte array per Arrow batch, cut at
white space, hashed, and looked up in a table that encodes each distinct word
once.

Words are handled as positions in the array, so the work per word is a few
NumPy steps, whatever is done with it afterwards (token ids or shingles).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, to keep the 64-bit
# arrays small; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
LONG_RANGE = 256  # bytes; longer ones are hashed one by one

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about SLICE_BYTES together."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
        yield first, last
        first = last


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand.

    Eight bytes at a time are spread over all bits and summed, each eight with a
    value for their place, so that no regular pattern of letters makes two
    ranges collide."""
    sizes = ends - starts
    sums = mix(sizes.astype(np.uint64) + np.uint64(0xD6E8FEB86659FD93))
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    short = np.flatnonzero((sizes > 0) & (sizes <= LONG_RANGE))
    place = 0
    while len(short):
        sums[short] += _spread(eights[starts[short] + place], sizes[short] - place, place)
        place += 8
        short = short[sizes[short] > place]
    for i in np.flatnonzero(sizes > LONG_RANGE).tolist():
        places = np.arange(0, sizes[i], 8)
        sums[i : i + 1] += _spread(eights[starts[i] + places], sizes[i] - places, places).sum()
    return mix(sums)


def _spread(eights: np.ndarray, left: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """Hashes of up to eight bytes each; only the first ``left`` ones count."""
    unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
    own = mix((eights << unused) + np.uint64(0x9E3779B97F4A7C15))
    return mix(own + np.asarray(places, np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def word_ranges(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes between text bounds and the bytes
    that ``between`` marks, ASCII white space unless told otherwise."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    return np.flatnonzero(word & (~before | edge[:-1])), np.flatnonzero(word & (~after | edge[1:])) + 1


def chunk_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word together with the white space before it;
    white space that ends a text is a chunk of its own. Chunks cover all bytes."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = _SPACE[data]
    cut = space & ~np.concatenate(([False], space[:-1]))
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))


class TokenTable:
    """Token ids of the distinct words seen so far, found by the words' hashes.

    ``encode`` gets a list of byte strings and returns one sequence of ids for
    each. After ``limit`` words the table starts afresh, which bounds its
    memory (about 60 bytes a word) and changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], limit: int = 1_500_000):
        self.encode = encode
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, keys: np.ndarray, words: list[bytes]) -> None:
        if len(self.keys) + len(words) > self.limit:
            self._clear()
        encoded = self.encode(words)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        rows = np.arange(len(words)) + len(self.starts) - 1
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        flat = np.concatenate([np.asarray(x, dtype=np.uint32) for x in encoded]) if isinstance(encoded[0], np.ndarray) else np.fromiter((i for x in encoded for i in x), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate((self.ids, flat))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, at, keys), np.insert(self.rows, at, rows)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ranges in order, and the number of ids of each range."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        hashes = hash_ranges(data, starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        keys, sample = ranked[new], order[new]
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            if len(self.keys) + int((~known).sum()) > self.limit:
                self._clear()
                known[:] = False
            lost = sample[~known]
            raw = data.tobytes()
            self._add(keys[~known], [raw[a:b] for a, b in zip(starts[lost].tolist(), ends[lost].tolist())])
            at = np.searchsorted(self.keys, keys)
        entry = np.empty(len(starts), np.int64)
        entry[order] = self.rows[at][np.cumsum(new) - 1]
        first = self.starts[entry]
        counts = self.starts[entry + 1] - first
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(first - before, counts) + np.arange(int(counts.sum()))], counts


def sums_between(counts: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``counts`` over the ranges that start within each text."""
    total = np.concatenate(([0], np.cumsum(counts)))
    at = np.searchsorted(starts, bounds)
    return total[at[1:]] - total[at[:-1]]
