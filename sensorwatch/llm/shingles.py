"""Word shingles of whole texts as 64-bit hashes, computed with numpy.

Words are runs of anything but space, tab, line breaks, vertical tab and form
feed, with A to Z in lower case.  A text's set holds its distinct runs of
``width`` words; a text of fewer words has the whole of it as its one run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 20

_random = np.random.default_rng(20240304)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number spread over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins and ends."""
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of the texts, some texts at a time.

    Yields the positions of texts that have words, their sets one after the
    other, each sorted, and the sets' starts with the end of the last.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        if len(part):
            rows, values, starts = _sets(part, offsets[first : last + 1] - offsets[first], width)
            if len(rows):
                yield rows + first, values, starts
        first = last


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = solid[inner]
    words = np.flatnonzero(begins)
    if not len(words):
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(1, int)

    place = np.arange(len(data))
    place[words[0] :] -= np.repeat(words, np.diff(words, append=len(data)))
    powers = np.full(int(place.max()) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    codes = _BYTE_CODES[data] * powers[place]
    codes[~solid] = 0
    hashes = mixed(np.add.reduceat(codes, words))

    of_text = np.searchsorted(words, offsets)  # the first word of each text, and the end
    counts = np.diff(of_text)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    rows = np.flatnonzero(runs)
    starts = np.concatenate(([0], np.cumsum(runs[rows])))
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - of_text[:-1][rows], runs[rows])
    length = np.repeat(np.minimum(counts[rows], width), runs[rows])
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    values = length.astype(np.uint64) * _WORD_CODES[-1]
    for k in range(width):
        values += np.where(length > k, padded[at + k], np.uint64(0)) * _WORD_CODES[k]
    values = mixed(values)

    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[starts[:-1]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return rows, values[fresh], kept[starts]
