"""Byte-pair encoding and decoding against the tokenizer itself, on made-up texts."""

import hashlib
import json
import os
import random

import numpy as np
import pytest

from sensorwatch.llm import jobs
from sensorwatch.llm.bpe import StreamDecoder, StreamEncoder, decode, encode, lookahead

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ALPHABETS = ["abcdest", "ing'srellvet", "aeio12!?'.s", "éèaös̈é̂xn", "日本語のaб한국", "a", "😀a👍🏽é", "ab c\n"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_lookahead_follows_chains_of_merges():
    assert lookahead([]) == 0
    assert lookahead([("a", "b")]) == 1
    # whether "c" joins "d" decides on "b c", which decides on "a b"
    assert lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    assert lookahead([("c", "d"), ("b", "c</w>"), ("a", "bc</w>")], "</w>") == 2


@pytest.mark.parametrize("name", FILES)
def test_windows_give_the_ids_of_whole_texts(name):
    encoder, decoder = StreamEncoder(_path(name), window=1500), StreamDecoder(_path(name))
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABETS[i % len(ALPHABETS)]) for _ in range(rng.randint(2000, 6000))) for i in range(80)]
    texts += ["".join(rng.choice(["<|endoftext|>", "<|endof", "a", "'s"]) for _ in range(1200)), "", " ", "." * 4000]
    windows = 0
    for text in texts:
        parts = list(encoder.encode(text[i : i + 700] for i in range(0, len(text), 700)))
        windows += len(parts)
        ids = np.concatenate(parts)
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert decoder.decode(ids) == encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        fed = "".join([decoder.feed(ids[i : i + 1]) for i in range(len(ids))])
        assert fed + decoder.finish() == decoder.decode(ids)
    assert windows > 2 * len(texts)  # most texts take several


@pytest.mark.parametrize("name", FILES)
def test_every_token_is_what_its_own_text_merges_to(name):
    """The encoder of new words looks up merged text, which is the same as long as this holds."""
    with open(_path(name)) as file:
        model = json.load(file)["model"]
    end = model["end_of_word_suffix"] or ""
    rank = {tuple(merge): i for i, merge in enumerate(model["merges"])}
    for token in model["vocab"]:
        marked = end and token != end and token.endswith(end)
        parts = list(token.removesuffix(end) if marked else token)
        parts[-1] += end if marked else ""
        while len(parts) > 1:
            _, i = min((rank.get(pair, len(rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            assert (parts[i], parts[i + 1]) in rank
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_documents_round_trip(spark):
    texts = [None, "", " \n", "Plain text, twice.", "Plain text, twice.", "é 日本 😀 ퟿", "x" * 50_000, "many words " * 9_000, "a<|endoftext|>b"]
    docs = spark.createDataFrame([(i if i % 4 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = _path("byte_bpe_50k.json")
    found = decode(encode(docs, path), path)
    assert sorted(r.text for r in found.collect()) == sorted(t or "" for t in texts)
    assert decode(encode(docs.where("false"), path), path).count() == 0


def test_checksums_of_ids_and_text(spark, tmp_path):
    texts = [None, "", "Don't stop", "x" * 40_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = StreamEncoder(_path(FILES[0])).tokenizer
    for row in jobs.encoded_documents(spark, str(tmp_path)).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        listed, text = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        )
