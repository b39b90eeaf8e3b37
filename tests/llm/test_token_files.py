"""Token files give back what the tokenizer gives for whole texts; flat files are split where they end."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from metermill.llm import token_counts, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def huffman_cost(counts):
    heap, total = sorted(counts), 0
    while len(heap) > 1:
        total += (pair := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, pair)
    return total


def test_code_lengths():
    rng = np.random.default_rng(3)
    for n in (2, 3, 17, 200):
        counts = rng.integers(1, 1000, n)
        lengths = token_files.code_lengths(counts).astype(int)
        assert (counts * lengths).sum() == huffman_cost(counts.tolist())
        limited = token_files.code_lengths(2 ** np.arange(min(n, 40)), 8).astype(int)
        assert limited.max() <= 8 and (0.5**limited).sum() <= 1
    assert token_files.code_lengths(np.array([0, 5, 0])).tolist() == [0, 1, 0]


def test_round_trip(spark, tmp_path):
    rng = random.Random(8)
    odd = [None, "", " \n ", "É é Σας ΟΔΟΣ", "a\tb c\x1cd", "don't 123 #$% <|endoftext|>x", "e ́ é", "x" * 5000, "it " * 60_000]
    texts = odd + [" ".join(rng.choice("the of Thing, tion 12 é".split()) for _ in range(rng.randrange(400))) for _ in range(80)]
    rows = [(None if i == 3 else 1000 - i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    token_files.write_token_file(df, f"{tmp_path}/f", TOKENIZER)
    got = sorted(token_files.read_token_file(spark, f"{tmp_path}/f").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda x: x[0] or 0), got, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, np.uint32).tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_no_texts(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string, part int")
    token_files.write_token_file(df, f"{tmp_path}/f", TOKENIZER)
    assert token_files.read_token_file(spark, f"{tmp_path}/f").collect() == []


def test_document_spans(spark, tmp_path):
    rng = random.Random(9)
    files = {f"f{k}.bin": [rng.choice((7, 7, 1, 2, 300)) for _ in range(n)] for k, n in enumerate((0, 1, 40, 333))}
    want = set()
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        begin, document = 0, 0
        for at, x in enumerate([*ids, None]):
            if x == 7 or x is None and begin < at:
                want.add((f"file:{tmp_path}/{name}", document, begin, at - begin, x == 7))
                begin, document = at + 1, document + 1
    for block in (5, 1 << 18):
        assert set(map(tuple, token_counts.document_spans(spark, str(tmp_path), 7, 2, block).collect())) == want


def test_spans_of_a_large_file(spark, tmp_path):
    """A made-up file of 2.2 GB, nearly all of it a hole that takes no disk."""
    n = 1_100_000_000
    with open(tmp_path / "large file.bin", "wb") as out:
        for at in (5, n - 3):
            out.seek(2 * at)
            out.write(np.array([7], "<u2").tobytes())
        out.truncate(2 * n)
    got = {tuple(r)[1:] for r in token_counts.document_spans(spark, str(tmp_path), 7, 2, 1 << 22).collect()}
    assert got == {(0, 0, 5, True), (1, 6, n - 9, True), (2, n - 2, 2, False)}


def test_pieces_have_the_ids_of_the_whole():
    rng = random.Random(5)
    parts = ["a", "S", "'", "'s", "'RE", "é", "É", "×", "ß", "ª", "Σ", "İ", "́", "̸", "<", "=", "|", "<|endoftext|>", "1", ".", ",", " ", "\n", "\t", " ", "漢", "H", "̱", "ÿ", "Ā"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    ids, begins = token_files.word_encoder(TOKENIZER).encode(pa.array(texts))
    want = Tokenizer.from_file(TOKENIZER).encode_batch_fast(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, begins[1:-1])] == [x.ids for x in want]
