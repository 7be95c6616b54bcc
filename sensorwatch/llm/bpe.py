"""Byte-pair encoding and decoding of whole texts as streams.

In a merge list, what comes next can change earlier tokens only so far back.
``lookahead`` computes that distance from the merges.  The encoder therefore
reads a text window by window, gives out the tokens that lie further back and
starts the next window behind them; the decoder turns ids into text with
nothing but the bytes of an unfinished character as its state.  Beyond the
text and ids themselves, both need the same memory for a text of any length.
"""

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorwatch.llm.arrow import lists, slices
from sensorwatch.llm.tokens import byte_letters, tokenizer

#: Characters read before tokens are given out.
WINDOW = 1 << 14
#: Characters or ids of several texts that are worked on together.
AT_ONCE = 1 << 20


def lookahead(merges: Iterable[tuple[str, str]], word_end: str = "") -> int:
    """How many symbols back the merges let later text change the tokens.

    Take two texts that begin alike and merge them side by side.  They first
    differ where the common part ends.  The difference moves to the left only
    when a merge (u, v) happens in one of them alone, and then by u.  The next
    such merge comes later in the list, and its right part begins with u.  So
    the longest chain of that kind is the bound; merges are visited in order,
    and ``reach`` has the longest chain so far whose last merge begins with a
    token.
    """
    reach: dict[str, int] = {}
    left_part: dict[str, str] = {}
    longest = 0
    for left, right in merges:
        before, start = 0, right
        while start:
            before = max(before, reach.get(start, 0))
            start = left_part.get(start, "")
        distance = before + len(left.removesuffix(word_end))
        reach[left] = max(reach.get(left, 0), distance)
        left_part[left + right] = left
        longest = max(longest, distance)
    return longest


class StreamEncoder:
    """Encodes texts like the tokenizer in ``path``, without special tokens added."""

    def __init__(self, path: str, window: int = WINDOW) -> None:
        self.words = tokenizer(path)
        self.tokenizer = self.words.tokenizer
        self.window = window
        model = json.loads(self.tokenizer.to_str())["model"]
        word_end = model.get("end_of_word_suffix") or ""
        special = [len(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # the end of a word, "'re" and a special token's name also depend on what follows
        self.unstable = lookahead([tuple(merge) for merge in model["merges"]], word_end) + max(special, default=0) + 4
        self.symbols = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.symbols[token_id] = len(token.removesuffix(word_end)) if word_end else len(token)

    def encode(self, parts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of the text that ``parts`` make up, as soon as they are stable."""
        held, enough = "", self.window
        for part in parts:
            held += part
            if len(held) < enough:
                continue
            cut = max(held.rfind(" "), held.rfind("\n"))
            if self.words.by_word and cut > 0:  # no word reaches across white space
                ids, held = self.words.ids(held[:cut]), held[cut:]
            else:
                ids, held = self._stable(held)
            enough = max(self.window, 2 * len(held))
            yield ids
        yield self.words.ids(held)

    def _stable(self, text: str) -> tuple[np.ndarray, str]:
        """The ids that no later text can change, and the text behind them."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ids, places = np.array(found.ids, "<u4"), found.offsets
        following = np.cumsum(self.symbols[ids][::-1])[::-1]
        for k in range(int(np.count_nonzero(following >= self.unstable)) - 1, 0, -1):
            start = places[k][0]
            # text read from here on gives the same tokens: no half character, accent or "'s" begins here
            if start >= places[k - 1][1] and text[start].isalnum() and not "̀" <= text[start] < "　":
                return ids[:k], text[start:]
        return ids[:0], text

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids; those that fit in a window are encoded together."""
        ids = iter(self.words.encode([text for text in texts if len(text) <= self.window]))
        return [next(ids) if len(text) <= self.window else np.concatenate(list(self.encode(self._parts(text)))) for text in texts]

    def _parts(self, text: str) -> Iterator[str]:
        return (text[i : i + self.window] for i in range(0, len(text), self.window))


class StreamDecoder:
    """Turns ids back into text, as the tokenizer in ``path`` does.

    A byte-level decoder keeps the first bytes of a character until the rest
    arrives, and replaces bytes that are no text.  A tokenizer without a
    decoder shows its tokens as they are, with a space between them.
    """

    def __init__(self, path: str) -> None:
        loaded = tokenizer(path).tokenizer
        decoder = json.loads(loaded.to_str())["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"no stream decoder for {decoder['type']}")
        self.by_byte = decoder is not None
        vocabulary = loaded.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        byte_of = byte_letters() if self.by_byte else {}
        for token, token_id in vocabulary.items():
            if not self.by_byte:
                tokens[token_id] = b" " + token.encode()
            elif all(c in byte_of for c in token):
                tokens[token_id] = bytes(byte_of[c] for c in token)
            else:
                tokens[token_id] = token.encode()
        self.tokens = pa.array(tokens, pa.large_binary())
        self.restart()

    def restart(self) -> None:
        self.open = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: np.ndarray) -> str:
        """The text that is certain after these ids."""
        if not len(ids):
            return ""
        found = self.tokens.take(pa.array(ids))
        _, ends, data = found.buffers()
        text = self.open.decode(memoryview(data)[: np.frombuffer(ends, np.int64)[len(ids)]])
        first = 0 if self.begun or self.by_byte else 1
        self.begun = True
        return text[first:]

    def finish(self) -> str:
        """The rest of the text; the next ids begin a new one."""
        rest = self.open.decode(b"", True)
        self.restart()
        return rest

    def decode(self, ids: np.ndarray) -> str:
        """The text of all ``ids``."""
        return "".join([*(self.feed(ids[i : i + WINDOW]) for i in range(0, len(ids), WINDOW)), self.finish()])


@cache
def loaded_encoder(path: str) -> StreamEncoder:
    """The encoder of a tokenizer, loaded once per worker."""
    return StreamEncoder(path)


@cache
def loaded_decoder(path: str) -> StreamDecoder:
    """The decoder of a tokenizer, loaded once per worker."""
    return StreamDecoder(path)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    A NULL or empty text has no ids.  Repeated rows and rows without a
    ``doc_id`` are encoded like any other; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_encoder(tokenizer_path)
        for batch in batches:
            for some in slices(batch, 1, AT_ONCE):
                ids = encoder.encode_all([text or "" for text in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column(0), lists(ids, pa.int32())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, what the ids of each row stand for.

    A row without ids, or with NULL, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = loaded_decoder(tokenizer_path)
        for batch in batches:
            for some in slices(batch, 1, AT_ONCE):
                ids = some.column(1)
                flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
                texts = [decoder.decode(part) for part in np.split(flat, ends[:-1])]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
