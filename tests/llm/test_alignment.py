"""Aligned tokens of two tokenizers against a plain comparison of whole texts, on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from sensorwatch.llm import alignment, jobs

ODD = [None, "", " ", "x ", "x  ", "a▁b", "▁", "<|endoftext|> <s>", "twice the same", "twice the same", "a\r\nb\x85 c\xa0d", "日本語 한국 😀é", "a\0b"]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(*alignment.default_tokenizers())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choice("ab Tc  \n\t.'s12éß日😀\r\xa0-▁" if i % 20 == 0 else "abcdest  .,é1\n") for _ in range(rng.randint(1, 300))) for i in range(150)]
    long = [" ".join("".join(rng.choice("aeiolstrn") for _ in range(rng.randint(1, 9))) for _ in range(3000)), "ab" * 5000 + " end", "word " * 2000]
    return [*ODD, *made, *long]


def _groups(text, aligner, byte_level):
    """(A ids, B ids) of each group by comparing the token ends of the whole text."""
    if not text:
        return []
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, aligner.pieces.encode(text)
    sides = [[(i, bytes_of[i].as_py()) for i in ids] for ids, bytes_of in zip((a, b), aligner.bytes_of)]
    if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
        return []
    ends = []
    for side in sides:
        done, found = 0, {}
        for token_id, token in side:
            done += len(token)
            found[done] = token_id
        ends.append(found)
    groups, last = [], 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(tuple([i for at, i in sorted(found.items()) if last < at <= end] for found in ends))
        last = end
    return groups


def test_documents_match_a_plain_comparison(spark, tmp_path, texts, aligner):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    byte_level = Tokenizer.from_file(alignment.default_tokenizers()[0])
    byte_level.encode_special_tokens = True
    groups = [_groups(text, aligner, byte_level) for text in texts]
    counts = Counter((a[-1], b[-1]) for of_text in groups for a, b in of_text)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = {r.doc_id: r for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, of_text in enumerate(groups):
        links = [(counts[a[-1], b[-1]], most[b[-1]]) for a, b in of_text]
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in of_text)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in of_text), sum(len(b) for _, b in of_text), len(of_text), len(of_text),
            sum(n == best for n, best in links), sum(n for n, _ in links), hashlib.sha256(listed.encode()).hexdigest() if listed else "",
        )


@pytest.mark.parametrize("size", [64, 1000])
def test_long_documents_are_joined_from_fragments(spark, texts, size):
    docs = spark.createDataFrame([(i if i % 5 else 0, t) for i, t in enumerate(texts)], "doc_id long, text string")
    paths = alignment.default_tokenizers()
    whole, cut = (sorted(map(tuple, alignment.align(docs, *paths, size=s).collect())) for s in (1 << 20, size))
    assert whole == cut


def test_ranges_cut_between_and_inside_words(aligner):
    text = "several words and " + "x" * 100 + "  then  more \n of them " * 5
    parts = list(alignment.ranges(text, 40))
    assert len(parts) > 3 and any(first > 0 for _, first, _ in parts)
    assert sum(last - first for _, first, last in parts) == len(text) + 1


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(docs, *alignment.default_tokenizers())
    assert alignment.describe(aligned, alignment.link_counts(aligned)).count() == 0


def test_words_are_parted_where_no_token_reaches_across():
    texts = ["", " ", "a b", " a b", "a  b ", "a\n b", "a　 b c", "é\xa0 b", "a \tb", "a\x1f b", "a b "]
    for text in texts:
        assert alignment._words(text) == re.split(r"(?<=\S) ", text)
