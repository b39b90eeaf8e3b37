"""Encoding in chunks equals encoding whole texts with tiktoken, and decoding gives the bytes back."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata
from collections import Counter

import numpy as np
import tiktoken

from metermill.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


def plain():
    return byte_pairs.codec(RANKS)._encoding


def got(df):
    return Counter((r.doc_id, tuple(np.frombuffer(r.ids, np.int32).tolist()), bytes(r.bytes)) for r in byte_pairs.decoded(df, RANKS).collect())


def test_equals_whole_texts(spark):
    rng = random.Random(1)
    parts = ["word", " word", "  ", "\n\n", " 12", "34", "don't", "é", "ß ", "#%", " ", "漢字", "🙂", "\t", "'", "s"]
    texts = ["".join(rng.choice(parts) for _ in range(n)) for n in (1, 5, 60, 200, 900, 3000)]
    texts += [None, "", " " * 500, "x" * 700, "a b" + "y" * 300 + " c" * 100, "#" * 130]
    rows = [(i % 7 or None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert isinstance(plain(), tiktoken.Encoding)
    want = Counter((i, tuple(plain().encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert got(byte_pairs.encoded(df, RANKS, chunk=64, overlap=16)) == want
    assert got(byte_pairs.encoded(df, RANKS)) == want


def test_every_character_splits_alike_in_short_and_long_texts():
    coder = byte_pairs.codec(RANKS)
    characters = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    characters += [chr(c) for c in byte_pairs._other_classes()[1]]
    for at in range(0, len(characters), 500):
        text = "".join(f"a{c} 1{c}" for c in characters[at : at + 500])
        assert [i for ids in coder.pieces(text)[1] for i in ids] == plain().encode_ordinary(text)


def test_digests(spark):
    texts = {1: "Some text, 12 words", 2: None, 3: "", 4: "long " * 10_000 + "\U00031350 end"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in byte_pairs.encoding_digests(df, RANKS).collect():
        text = texts[r.doc_id] or ""
        ids = plain().encode_ordinary(text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, ids int")
    assert byte_pairs.encoding_digests(df, RANKS).collect() == []


def test_very_long_white_space():
    for text in (" " * 2_000_000, "\n " * 20_000 + "x"):
        ids = byte_pairs.codec(RANKS).encode(text)
        assert byte_pairs.codec(RANKS).decode(ids) == text.encode()
