"""Packing documents into token sequences by order-preserving dynamic programming.

The documents' tokens form one stream in table order.  The stream is cut into
windows so that padding plus penalties for cuts inside documents is smallest:
a cut between documents is free, one between sentences costs a little, one
inside a sentence more.  Since padding is linear in a window's length, the
best start of a window is the minimum of a sliding range, which a monotone
queue holds.
"""

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorwatch.llm.tokens import tokenizer

LENGTH = 2048
END_OF_TEXT = 1
#: Costs of a cut after a sentence and inside one, in tokens of padding.
SENTENCE_CUT, HARD_CUT = 4, 16
#: Longer stretches without a sentence's end get possible cuts this far apart.
HARD_STEP = 48
#: Characters whose tokens are cut together; a longer document is taken alone.
CHARS_AT_ONCE = 1 << 21

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def possible_cuts(ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 to its end, and the cost of each.

    ``ends`` has the end of each document, ``sentence_ends`` those of sentences.
    """
    soft = np.union1d(sentence_ends, ends)
    before = np.concatenate(([0], soft[:-1]))
    steps = (soft - before - 1) // HARD_STEP
    hard = np.repeat(before, steps) + HARD_STEP * (np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
    cuts = np.union1d(np.union1d(soft, hard), [0])
    costs = np.full(len(cuts), SENTENCE_CUT)
    costs[np.isin(cuts, hard)] = HARD_CUT
    costs[np.isin(cuts, ends)] = 0
    return cuts, costs


def best_windows(cuts: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The window ends of least total cost, from 0 to the last cut.

    Each window but the last holds ``length`` tokens at most and pays for its
    padding.  The last one is never padded.
    """
    place, cost = cuts.tolist(), costs.tolist()
    total = place[-1]
    came_from = [0] * len(place)
    # with value = best cost up to i + place[i], a window from i to j costs value[i] + length - place[j]
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[0][1]] < here - length:
            queue.popleft()
        value, came_from[j] = queue[0]
        if here == total:
            # no padding: the cheapest start in reach
            came_from[j] = min(queue, key=lambda v: v[0] - place[v[1]])[1]
            break
        value += length + cost[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    ends, j = [], len(place) - 1
    while j:
        ends.append(place[j])
        j = came_from[j]
    return [0, *reversed(ends)]


def without_padding(start: int, end: int) -> list[int]:
    """Ends of windows between the two whose lengths are powers of two."""
    ends = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        ends.append(start)
    return ends


def pack(documents: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Documents as pieces of sequences of at most ``length`` tokens.

    A document's tokens are its text's ids and an end-of-text id; a NULL or
    empty text has the latter only.  Returns one row per piece: ``doc_id``,
    ``start`` (the document's tokens before it), ``length``, ``ids`` (unsigned
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Every token lies in exactly one piece.
    Repeated rows and rows without an id are packed like any other.

    The tokens left over at the end of a batch go to sequences whose lengths
    are powers of two, which need no padding.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        ends_sentence = encoder.ending_in(".!?")
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + CHARS_AT_ONCE, "right")))
                some = batch.slice(first, last - first)
                texts = encoder.encode([t or "" for t in some.column(1).to_pylist()])
                pieces, used = _pieces(some.column(0), texts, ends_sentence, length, next_id)
                next_id += used
                yield pieces
                first = last

    return documents.select("doc_id", "text").mapInArrow(windows, PIECE_SCHEMA)


def _pieces(doc_ids: pa.Array, texts: list[np.ndarray], ends_sentence: np.ndarray, length: int, first_id: int) -> tuple[pa.RecordBatch, int]:
    stop = np.array([END_OF_TEXT], "<u4")
    stream = np.concatenate([part for text in texts for part in (text, stop)])
    doc_ends = np.cumsum([len(text) + 1 for text in texts])
    cuts, costs = possible_cuts(doc_ends, np.flatnonzero(ends_sentence[stream]) + 1)
    ends = best_windows(cuts, costs, length)
    ends = np.array([*ends[1:-1], *without_padding(ends[-2], ends[-1])])

    stops = np.union1d(ends, doc_ends)
    starts = np.concatenate(([0], stops[:-1]))
    doc = np.searchsorted(doc_ends, starts, "right")
    doc_starts = np.concatenate(([0], doc_ends[:-1]))
    window = np.searchsorted(ends, starts, "right")
    window_starts = np.concatenate(([0], ends[:-1]))
    # the pieces lie side by side in the stream, so they share its memory
    byte_ends = pa.array(np.concatenate(([0], stops)) * stream.itemsize, pa.int32())
    columns = [
        doc_ids.take(pa.array(doc)),
        pa.array(starts - doc_starts[doc]),
        pa.array(stops - starts),
        pa.Array.from_buffers(pa.binary(), len(stops), [None, byte_ends.buffers()[1], pa.py_buffer(stream)]),
        pa.array((doc_ends - doc_starts)[doc]),
        pa.array(window + first_id),
        pa.array(starts - window_starts[window]),
    ]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), len(ends)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
