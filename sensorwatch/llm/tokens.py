"""Token ids of whole texts, with each worker encoding a recurring word once."""

import json
import re
import unicodedata
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

#: Words after which a worker forgets those it has not met lately.
CACHED_WORDS = 150_000

WORD_END = "</w>"
_SAMPLE_TEXTS = ("Ab", "ab.", ".", "DON'T go, é1\n")

#: Texts that go through the tokenizer as a whole: other scripts, rare control
#: characters and names of special tokens, which Python might treat differently.
_SPECIAL = re.compile(f"[^\x01-\x1b -{chr(0x36F)}{chr(0x2000)}-{chr(0x206F)}]|<\\|")


class Memory:
    """What a worker has found out about words, ``known`` by word.

    When there are many, those not asked for since the last such time are
    forgotten, so that frequent words stay.
    """

    def __init__(self, limit: int = CACHED_WORDS) -> None:
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, words: set[str]) -> list[str]:
        """Those of ``words`` that the caller must add to ``known``; the others are in it."""
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}
        new = words.difference(self.known)
        kept = list(filter(self.older.__contains__, new))
        self.known.update(zip(kept, map(self.older.__getitem__, kept)))
        return list(new.difference(kept))


class WordTokenizer:
    """Encodes like the tokenizer in ``path``, without special tokens added.

    If that tokenizer drops white space and case and marks the ends of words,
    a text's words are encoded apart from each other and remembered; new words
    go through a faster encoder with the same vocabulary, in which a zero byte
    stands for the end of a word.  Otherwise texts are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words = Memory()
        vocabulary = self.tokenizer.get_vocab()
        words = re.search(r'"Split","pattern":{"Regex":("(?:[^"\\]|\\.)*")},"behavior":"Removed","invert":true', self.tokenizer.to_str())
        self.by_word = bool(words) and len(vocabulary) <= 1 << 16 and all(c + WORD_END in vocabulary for c in "az.")
        if self.by_word:
            self.word = regex.compile(json.loads(words[1]))
            self.fast = tiktoken.Encoding(
                "words", pat_str="\n|[^\0\n]+\0", mergeable_ranks=_as_bytes(vocabulary), special_tokens={}
            )
            self.line_end = self.fast.encode_single_token("\n")
            self.by_word = all(self.ids(t).tolist() == self._whole(t).tolist() for t in _SAMPLE_TEXTS)

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as 32-bit numbers."""
        return self.encode([text])[0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids as 32-bit numbers; words new to the worker are encoded together."""
        pieces = [
            unicodedata.normalize("NFC", text).lower().split() if self.by_word and not _SPECIAL.search(text) else None for text in texts
        ]
        if new := self.words.missing(set(chain.from_iterable(filter(None, pieces)))):
            self._learn(new)
        find = self.words.known.__getitem__
        return [
            self._whole(text) if found is None else np.frombuffer(b"".join(map(find, found)), np.uint16).astype("<u4")
            for text, found in zip(texts, pieces)
        ]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces between white space, each one or more words, as lines of one text."""
        lines = self.word.sub("\\g<0>\0", "\n".join(pieces))
        ids = self.fast.encode_to_numpy(lines + "\n", disallowed_special=())
        ends = np.flatnonzero(ids == self.line_end)
        raw = ids.astype(np.uint16).tobytes()
        starts = [0, *(2 * ends + 2).tolist()]
        self.words.known.update(zip(pieces, map(raw.__getitem__, map(slice, starts, (2 * ends).tolist()))))

    def ending_in(self, marks: str) -> np.ndarray:
        """For each id, whether its token's text ends in one of ``marks``."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, token_id in self.tokenizer.get_vocab().items():
            ends[token_id] = token.removesuffix(WORD_END).endswith(tuple(marks))
        return ends


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    The letters are read off characters of every length that UTF-8 has; bytes
    that occur in no text stand for the letters of the same number.
    """
    letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_of = {}
    for code in chain(range(0x800), range(0x800, 0xD800, 0x40), range(0xE000, 0x110000, 0x400)):
        shown = "".join(word for word, _ in letters.pre_tokenize_str(chr(code)))
        byte_of.update(zip(shown, chr(code).encode()))
    return byte_of | {chr(byte): byte for byte in set(range(256)).difference(byte_of.values())}


def _as_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary's tokens as UTF-8, the end of a word as a zero byte."""
    byte_of = byte_letters()
    found = {}
    for token, token_id in vocabulary.items():
        text = token.removesuffix(WORD_END)
        if text and all(c in byte_of for c in text):
            found[bytes(byte_of[c] for c in text) + b"\0" * token.endswith(WORD_END)] = token_id
    return found


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, loaded once per worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
