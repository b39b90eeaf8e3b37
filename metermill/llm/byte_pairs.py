"""Byte-level BPE encoding in overlapping chunks, and decoding.

A text longer than a chunk is cut into overlapping chunks, which are
pre-tokenised and encoded in parallel as rows of their own. What follows a
pre-token boundary does not depend on what precedes it, so two neighbouring
chunks agree from the first boundary that both have in their overlap; there they
are stitched. If an overlap holds no common boundary (one pre-token spans it),
the text is put together again from its chunks and encoded in one piece.
Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import slices

#: Splits text into pre-tokens: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
#: Characters after a boundary that can decide whether it is one.
LOOK_AHEAD = 4
#: Pre-tokens remembered by a task with their ids; beyond it the memory starts anew.
REMEMBERED = 100_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=1)
def _other_classes() -> tuple[np.ndarray, dict[int, str]]:
    """Whether ``regex`` and tiktoken put a character into different classes, and for those a stand-in of tiktoken's class.

    The two libraries follow different versions of Unicode.
    """
    single_bytes = {bytes([i]): i for i in range(256)}
    out = {}
    for pattern, example in ((r"\p{L}", "é"), (r"\p{N}", "1"), (r"\s", "\t"), (r"[^\s\p{L}\p{N}]", "!")):
        class_of_tiktoken = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        here = regex.compile(f"{pattern}+")
        for plane in range(17):
            characters = "".join(chr(c) for c in range(plane << 16, plane + 1 << 16) if not 0xD800 <= c < 0xE000)
            matched = bytes(class_of_tiktoken.encode_ordinary(characters)).decode()
            out |= dict.fromkeys(map(ord, here.sub("", matched)), example)
    differs = np.zeros(0x110000, bool)
    differs[list(out)] = True
    return differs, out


class BytePairCodec:
    """Encoder and decoder for one file of ranks (base64 bytes and id per line)."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, tuple[int, ...]] = {}

    def _of_piece(self, piece: str) -> tuple[int, ...]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        ids = tuple(self._encoding._encode_single_piece(piece))
        if len(piece) < 64:
            self._known[piece] = ids
        return ids

    def pieces(self, text: str) -> tuple[list[str], list[tuple[int, ...]]]:
        """The pre-tokens of ``text`` and the ids of each."""
        differs, stand_ins = _other_classes()
        if differs[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            found = [text[m.start() : m.end()] for m in self._pieces.finditer(text.translate(stand_ins))]
        else:
            found = self._pieces.findall(text)
        known = self._known
        return found, [known.get(x) or self._of_piece(x) for x in found]

    def encode(self, text: str) -> list[int]:
        if len(text) <= CHUNK_CHARS:
            return self._encoding.encode_ordinary(text)
        # The library's own splitting runs out of stack on a very long run of white space.
        return [i for ids in self.pieces(text)[1] for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> BytePairCodec:
    """One codec per Python worker and file."""
    return BytePairCodec(ranks_path)


def _packed(rows: list[list[int]]) -> pa.Array:
    return pa.array([np.array(ids, np.int32).tobytes() for ids in rows], pa.binary())


#: Makes a result batch from doc_ids and the ids of each; the text is its Spark schema.
Output = tuple[str, Callable[[BytePairCodec, pa.Array, list[list[int]]], pa.RecordBatch]]


def _as_ids(_codec: BytePairCodec, doc_ids: pa.Array, ids: list[list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([doc_ids, _packed(ids)], ["doc_id", "ids"])


def _as_digests(codec: BytePairCodec, doc_ids: pa.Array, ids: list[list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            doc_ids,
            pa.array(map(len, ids), pa.int64()),
            pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids]),
            pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids]),
        ],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    )


IDS: Output = ("doc_id long, ids binary", _as_ids)
DIGESTS: Output = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", _as_digests)


def _encoded_whole(ranks_path: str, output: Output):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks_path)
        for batch in slices(batches, "text"):
            yield output[1](coder, batch.column("doc_id"), [coder.encode(text or "") for text in batch.column("text").to_pylist()])

    return run


def _chunks(chunk: int, overlap: int):
    """Rows (row, chunk, doc_id, text): each chunk reaches ``overlap`` characters into the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row, doc_id, text in zip(*(batch.column(k).to_pylist() for k in ("row", "doc_id", "text")), strict=True):
                cuts = range(0, len(text), chunk)
                parts = [text[at : at + chunk + overlap] for at in cuts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()), pa.array([doc_id] * len(parts), pa.int64()), pa.array(parts)],
                    ["row", "chunk", "doc_id", "text"],
                )

    return run


def _encoded_chunks(ranks_path: str, chunk: int, overlap: int):
    """Adds to each chunk its ids, and its boundaries in both overlaps with the number of ids before each.

    Where a chunk ends may change the boundaries in its last few characters, so
    those are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            all_ids, bounds = [], []
            for text in batch.column("text").to_pylist():
                pieces, ids = codec(ranks_path).pieces(text)
                at = np.concatenate(([0], np.cumsum([len(x) for x in pieces])))[:-1]
                before = np.concatenate(([0], np.cumsum([len(x) for x in ids])))[:-1]
                near = (at <= overlap) | (at >= chunk) & (at <= len(text) - LOOK_AHEAD)
                bounds.append(np.stack((at[near], before[near])).astype(np.int64).tobytes())
                all_ids.append([i for x in ids for i in x])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("row", "chunk", "doc_id", "text")), _packed(all_ids), pa.array(bounds, pa.binary())],
                ["row", "chunk", "doc_id", "text", "ids", "bounds"],
            )

    return run


def _stitched(ranks_path: str, chunk: int, output: Output):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        ids = [np.frombuffer(x, np.int32) for x in table.column("ids").to_pylist()]
        bounds = [np.frombuffer(x, np.int64).reshape(2, -1) for x in table.column("bounds").to_pylist()]
        out, begin = [], 0
        for k, (left, right) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            common, at_left, at_right = np.intersect1d(left[0] - chunk, right[0], return_indices=True)
            usable = np.flatnonzero((common >= 0) & (left[1][at_left] >= begin))
            if not len(usable):
                texts = table.column("text").to_pylist()
                whole = "".join(x[:chunk] for x in texts[:-1]) + texts[-1]
                out = [np.array(codec(ranks_path).encode(whole), np.int32)]
                break
            out.append(ids[k][begin : left[1][at_left[usable[0]]]])
            begin = int(right[1][at_right[usable[0]]])
        else:
            out.append(ids[-1][begin:])
        doc_id = table.column("doc_id").slice(0, 1).combine_chunks()
        return pa.Table.from_batches([output[1](codec(ranks_path), doc_id, [np.concatenate(out).tolist()])])

    return run


def encoded(docs: DataFrame, ranks_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, output: Output = IDS) -> DataFrame:
    """doc_id and ids (little-endian 32-bit numbers) of every row of ``docs``, or another ``output`` made of them.

    ``ranks_path`` must be readable on every machine. Null and empty texts have no
    ids. Rows that repeat a doc_id are encoded each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    whole = docs.where(~long).mapInArrow(_encoded_whole(ranks_path, output), output[0])
    cut = (
        docs.where(long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(_chunks(chunk, overlap), "row long, chunk int, doc_id long, text string")
        .repartition("row", "chunk")
        .mapInArrow(_encoded_chunks(ranks_path, chunk, overlap), "row long, chunk int, doc_id long, text string, ids binary, bounds binary")
        .groupBy("row")
        .applyInArrow(_stitched(ranks_path, chunk, output), output[0])
    )
    return whole.union(cut)


def decoded(encodings: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids and the bytes they stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = [codec(ranks_path).decode(np.frombuffer(x, np.int32).tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encodings.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of ids, a digest of them, and a digest of what they decode to.

    Encoding, decoding and digests share one step, so a task holds the ids of a few texts at a time.
    """
    return encoded(docs, ranks_path, output=DIGESTS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' ids by the ranks in the folder that TOKENIZER_DIR names."""
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
