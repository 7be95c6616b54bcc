"""Aligning the tokens that two tokenizers make of the same text.

Token ends that fall on the same byte cut both token sequences into groups.
The tokens that end in a byte range form a fragment: what comes before its
first common end is the open rest of a group that began earlier, then come
closed groups, and what follows the last common end is open to the right.
Joining two fragments joins the open parts between them to one group.  That is
associative, so a very long document is cut into ranges, which separate tasks
encode, and its fragments are joined as a tree.

A fragment is stored as both sequences of 16-bit ids and, for each token, a
bit that says whether a common end closes it.  Joining concatenates them.
"""

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorwatch.llm.arrow import slices
from sensorwatch.llm.storage import stored
from sensorwatch.llm.tokens import Memory, byte_letters

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a document that one task encodes; longer documents are cut.
RANGE = 1 << 16
#: Fragments joined by one task.
JOINED = 16
#: Characters of several documents that are encoded together.
AT_ONCE = 1 << 19
#: Words that a worker remembers before it forgets those it has not met lately.
KNOWN_WORDS = 100_000
#: Different words encoded as one text.
WORDS_AT_ONCE = 4096

#: No token of either kind reaches across a space behind a visible character.
_PLACE = re.compile(r"(?<=\S) ")
#: Spaces that are no such places follow white space, or begin the text.
_GAPS = [space + " " for space in map(chr, range(0x3001)) if re.match(r"\s", space)]
_ASCII_GAPS = [gap for gap in _GAPS if gap.isascii()]

# a worker remembers each word as codes: an id, and flags for a common end and for the second tokenizer
_CLOSED, _SECOND, _BAD = (np.uint32(1 << bit) for bit in (16, 17, 18))
_UNSOUND = _BAD.tobytes()

FRAGMENT = "a binary, a_closed binary, b binary, b_closed binary, sound boolean"
_NAMES = ["a", "a_closed", "b", "b_closed", "sound"]
_DESCRIBED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def _words(text: str) -> list[str]:
    """What lies between the places in ``text`` that no token reaches across."""
    gaps = _ASCII_GAPS if text.isascii() else _GAPS
    if text.startswith(" ") or any(gap in text for gap in gaps):
        return _PLACE.split(text)
    return text.split(" ")


class Tokens(NamedTuple):
    """One tokenizer's ids and whether a common end closes each."""

    ids: np.ndarray
    closed: np.ndarray

    def part(self, begin: int, end: int) -> "Tokens":
        return Tokens(self.ids[begin:end], self.closed[begin:end])


class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        vocabulary = Tokenizer.from_file(byte_path).get_vocab(with_added_tokens=False)
        byte_of = byte_letters()
        ranks = {bytes(byte_of[c] for c in token): token_id for token, token_id in vocabulary.items()}
        self.byte_level = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if max(len(names), *ranks.values()) > 1 << 16 or any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the vocabularies must fit 16-bit ids, and no piece may reach across a space")
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, token_id in ranks.items():
            a_bytes[token_id] = token
        b_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.bytes_of = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.known = Memory(KNOWN_WORDS)
        self.lengths = tuple(pc.binary_length(found).to_numpy() for found in self.bytes_of)

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both encodings of a space and ``text``, or None if one doesn't give its bytes back."""
        pieces = self.pieces.encode(text, num_threads=1) if text else [self.pieces.piece_to_id("▁")]
        both = self.byte_level.encode_to_numpy(" " + text, disallowed_special=()), np.array(pieces, np.uint32)
        wanted = (" " + text).encode()
        for ids, bytes_of, lengths in zip(both, self.bytes_of, self.lengths):
            if lengths[ids].sum() != len(wanted) or bytes_of.take(pa.array(ids)).buffers()[2].slice(0, len(wanted)) != pa.py_buffer(wanted):
                return None
        return both

    def _learn(self, words: set[str], last: set[str]) -> None:
        """Encode words, each what lies between two places that no token reaches across.

        Words that end in white space only occur among the ``last`` ones of
        texts and are encoded alone, the others together.  A word that isn't
        given back byte by byte has no tokens.
        """
        loose = [word for word in last & words if not word or word[-1].isspace()]
        words = list(words.difference(loose))
        runs = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)] + [[word] for word in loose]
        while runs:
            some = runs.pop()
            both = self._ids(" ".join(some))
            if both is None and len(some) > 1:
                runs += [some[: len(some) // 2], some[len(some) // 2 :]]
                continue
            if both is None:
                self.known.known[some[0]] = _UNSOUND
                continue
            ends = [np.cumsum(lengths[ids]) for ids, lengths in zip(both, self.lengths)]
            word_ends = np.cumsum(pc.binary_length(pa.array(some)).to_numpy() + 1)
            parts = []
            for ids, own, other, side in zip(both, ends, ends[::-1], (0, _SECOND)):
                marks = np.zeros(word_ends[-1] + 1, np.uint32)
                marks[other] = _CLOSED
                raw = (ids | marks[own] | side).astype("<u4").tobytes()
                stops = (4 * np.searchsorted(own, word_ends, "right")).tolist()
                parts.append(map(raw.__getitem__, map(slice, [0, *stops], stops)))
            self.known.known.update(zip(some, map(add, *parts)))

    def texts(self, texts: list[str | None]) -> Iterator[tuple[Tokens, Tokens] | None]:
        """Both token sequences of a space and each text; None for None, or if one doesn't give the text back.

        Each different word is encoded once, and a text is joined from the
        fragments of its words.
        """
        split = [[] if text is None else _words(text) for text in texts]
        if new := self.known.missing(set(chain.from_iterable(split))):
            self._learn(set(new), {words[-1] for words in split if words})
        find = self.known.known.__getitem__
        for words in split:
            codes = np.frombuffer(b"".join(map(find, words)), "<u4")
            if not len(codes) or codes.max() >= _BAD:
                yield None
                continue
            second = codes >= _SECOND
            yield tuple(Tokens(c.astype("<u2"), (c & _CLOSED).astype(bool)) for c in (codes[~second], codes[second]))


@cache
def loaded_aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two vocabularies, loaded once per worker."""
    return Aligner(byte_path, piece_path)


@cache
def _listed_ids() -> pa.Array:
    """Every id as text with a comma, a bar and a semicolon."""
    return pa.array([f"{i}{mark}".encode() for i in range(1 << 16) for mark in ",|;"], pa.large_binary())


def _row(found: tuple[Tokens, Tokens] | None) -> tuple:
    if found is None:
        return b"", b"", b"", b"", False
    return tuple(x for t in found for x in (t.ids.tobytes(), np.packbits(t.closed).tobytes())) + (True,)


def _read(ids: bytes, closed: bytes) -> Tokens:
    ids = np.frombuffer(ids, "<u2")
    return Tokens(ids, np.unpackbits(np.frombuffer(closed, np.uint8), count=len(ids)).astype(bool))


def _fragments(rows: list[tuple]) -> list[pa.Array]:
    types = [pa.binary()] * 4 + [pa.bool_()]
    return [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, types)]


def joined(fragments: pa.Table) -> list[pa.Array]:
    """One fragment made of several, which follow each other; none is sound if one isn't."""
    rows = fragments.to_pylist()
    if not all(row["sound"] for row in rows):
        return _fragments([_row(None)])
    both = []
    for side in "ab":
        parts = [_read(row[side], row[f"{side}_closed"]) for row in rows]
        both.append(Tokens(*(np.concatenate(column) for column in zip(*parts))))
    return _fragments([_row(tuple(both))])


def ranges(text: str, size: int = RANGE) -> Iterator[tuple[str, int, int]]:
    """``text`` cut into ranges of about ``size`` characters.

    Yields, for each range, a stretch of whole words around it and the bytes
    between which the range's tokens end, counted from a space before the
    stretch.  A cut inside a word so long that encoding it twice would be
    wasteful is moved to the word's end.
    """

    cuts = [(0, -1, 0)]  # where a range begins, and the places before and after
    for cut in range(size, len(text), size):
        if cut <= cuts[-1][0]:
            continue
        lowest, before, after = cut - size // 4, cut, _PLACE.search(text, cut)
        after = after.start() if after else len(text)
        while before >= lowest and not _PLACE.match(text, before):
            before = text.rfind(" ", lowest, before)
        near = before >= lowest and after - cut <= size // 4
        cuts.append((cut, before, after) if near else (after, after, after))
    cuts = [c for c in cuts if c[0] < len(text)] + [(len(text), len(text), len(text))]
    for (begin, first, _), (end, _, last) in zip(cuts, cuts[1:]):
        stretch = text[first + 1 : last]
        skipped = 0 if begin == first or begin == 0 else 1 + len(text[first + 1 : begin].encode())
        yield stretch, skipped, 1 + len(text[first + 1 : end].encode())


def align(documents: DataFrame, byte_path: str, piece_path: str, size: int = RANGE) -> DataFrame:
    """``doc_id`` and the document's one fragment, with columns as in FRAGMENT.

    Both tokenizers read a space and the text.  Texts that are NULL or empty,
    or that one of the tokenizers does not give back byte by byte, have no
    tokens and are not ``sound``.  Repeated rows and rows without a ``doc_id``
    are aligned like any other; other columns are not read.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded_aligner(byte_path, piece_path)
        for batch in batches:
            for some in slices(batch, 1, AT_ONCE):
                rows = [_row(found) for found in aligner.texts([text or None for text in some.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([some.column(0), *_fragments(rows)], ["doc_id", *_NAMES])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            for part, (stretch, first, last) in enumerate(ranges(some.column(2)[0].as_py(), size)):
                place = [pa.array([part], pa.int32()), pa.array([stretch]), pa.array([first]), pa.array([last])]
                yield pa.RecordBatch.from_arrays([*some.columns[:2], *place], ["row", "doc_id", "part", "text", "first", "last"])

    def of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded_aligner(byte_path, piece_path)
        for batch in batches:
            for some in slices(batch, 3, AT_ONCE):
                rows = []
                firsts, lasts = (some.column(i).to_pylist() for i in (4, 5))
                for found, first, last in zip(aligner.texts(some.column(3).to_pylist()), firsts, lasts):
                    if found:
                        ends = [np.cumsum(lengths[t.ids]) for t, lengths in zip(found, aligner.lengths)]
                        found = tuple(t.part(*np.searchsorted(e, [first, last], "right")) for t, e in zip(found, ends))
                    rows.append(_row(found))
                yield pa.RecordBatch.from_arrays([*some.columns[:3], *_fragments(rows)], ["row", "doc_id", "part", *_NAMES])

    def join(key: tuple, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        return pa.Table.from_arrays([*(parts.column(c)[:1] for c in ("row", "doc_id")), pa.array([key[1].as_py()], pa.int32()), *joined(parts)], ["row", "doc_id", "part", *_NAMES])

    documents = documents.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > size
    short = documents.where(~long).mapInArrow(whole, f"doc_id long, {FRAGMENT}")
    rows = stored(documents.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long-texts")
    longest = rows.agg(F.max(F.length("text"))).first()[0] or 0
    schema = f"row long, doc_id long, part int, {FRAGMENT}"
    parts = rows.mapInArrow(cut, "row long, doc_id long, part int, text string, first long, last long").repartition("row", "part").mapInArrow(of_range, schema)
    while longest > size:  # each turn joins neighbours, until every document has one fragment
        parts = parts.groupBy("row", F.floor(F.col("part") / JOINED).cast("int").alias("next")).applyInArrow(join, schema)
        longest /= JOINED
    return short.union(parts.select(short.columns))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids end together in all documents: ``a``, ``b``, ``links``.

    Of two tokens that end together, one ends with the other.  So there are no
    more different pairs than bytes in the two vocabularies.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links = np.zeros((2, 0), np.int64)
        for some in chain.from_iterable(slices(batch, 1, AT_ONCE) for batch in batches):
            (a, b), _ = _together(some)
            new = np.unique(_pairs(a, b), return_counts=True)
            pairs, place = np.unique(np.concatenate((pairs, new[0])), return_inverse=True)
            links = np.bincount(place, np.concatenate((links, new[1])), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])

    counted = aligned.select("doc_id", "a", "a_closed", "b", "b_closed").mapInArrow(count, "pair long, links long")
    pair = F.col("pair")
    return counted.groupBy("pair").agg(F.sum("links").alias("links")).select(
        F.shiftright(pair, 16).cast("int").alias("a"), pair.bitwiseAND(0xFFFF).cast("int").alias("b"), "links"
    )


def _pairs(a: Tokens, b: Tokens) -> np.ndarray:
    return a.ids[a.closed].astype(np.int64) << 16 | b.ids[b.closed]


def _together(rows: pa.RecordBatch) -> tuple[tuple[Tokens, Tokens], list[np.ndarray]]:
    """The tokens of all rows in one sequence for each tokenizer, and where each row's begin and end."""
    both, ends = [], []
    for side in "ab":
        parts = [_read(*row) for row in zip(rows.column(side).to_pylist(), rows.column(f"{side}_closed").to_pylist())]
        both.append(Tokens(np.concatenate([p.ids for p in parts]), np.concatenate([p.closed for p in parts])))
        ends.append(np.cumsum([0, *(len(p.ids) for p in parts)]))
    return tuple(both), ends


def describe(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document's groups and how usual its links are.

    ``counts`` is as ``link_counts`` returns it.  Returns ``doc_id``, ``n_a``
    and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that end
    together, one in each group), ``n_best`` (links that are the most frequent
    one of their b id, or as frequent), ``count_sum`` (counts of all links)
    and ``groups``, which lists ids as ``a1,a2|b1;a3|b2,b3``.  Documents
    without tokens have zeros and an empty text.
    """
    # no more rows than the vocabularies have bytes, see link_counts
    table = counts.toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    a, b, links = (table.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "links"))
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, b, links)
    shared = aligned.sparkSession.sparkContext.broadcast((a << 16 | b, links, links == most[b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = shared.value
        for batch in batches:
            for some in slices(batch, 1, AT_ONCE):
                (a, b), (a_ends, b_ends) = _together(some)
                at = np.searchsorted(known, _pairs(a, b))
                closes = np.concatenate(([0], np.cumsum(a.closed)))[a_ends]
                columns = [a_ends, b_ends, closes, closes]
                columns += [np.concatenate(([0], np.cumsum(of_link[at])))[closes] for of_link in (best, links)]
                columns = [pa.array(np.diff(c), pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays([some.column(0), *columns, _listed(a, b, a_ends + b_ends)], _DESCRIBED)

    return aligned.select("doc_id", "a", "a_closed", "b", "b_closed").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )


def _listed(a: Tokens, b: Tokens, ends: np.ndarray) -> pa.Array:
    """The groups of each row as text."""
    in_order = np.zeros(ends[-1], np.int64)
    for tokens, others, ahead, mark in ((a, b, 0, 1), (b, a, 1, 2)):
        # before a token come the other kind's tokens of all earlier groups; before b tokens, of their own group too
        group = np.cumsum(tokens.closed) - tokens.closed + ahead
        before = np.concatenate(([0], np.flatnonzero(others.closed) + 1))
        in_order[np.arange(len(group)) + before[group]] = tokens.ids.astype(np.int64) * 3 + tokens.closed * mark
    found = _listed_ids().take(pa.array(in_order))
    places = np.frombuffer(found.buffers()[1], np.int64)[ends].tolist() if len(in_order) else [0] * len(ends)
    data = found.buffers()[2]
    data = data.to_pybytes() if data else b""
    return pa.array([data[begin : max(begin, end - 1)].decode() for begin, end in zip(places, places[1:])], pa.string())


def default_tokenizers() -> tuple[str, str]:
    """A byte-level and a SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
