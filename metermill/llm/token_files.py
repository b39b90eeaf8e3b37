"""Token-id files in canonical Huffman code.

1. Texts are encoded once, and their ids stored in the shared folder. Their
   counts give one length-limited code, kept as the length of each id's code.
2. The ids are put in ascending order of doc_id and written as blocks. A block
   holds whole texts and is decoded on its own. Every ``STRIDE`` ids it notes the
   bit at which the next one begins, so all stretches are decoded side by side.

The files are Parquet: ``blocks`` (part, block, doc_ids, n_tokens, offsets, bits)
and ``code`` (lengths). Part and block number the blocks in order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_folder
from .shared import store
from .words import slices, text_bytes

MAX_BITS = 20
STRIDE = 128
#: Text encoded at once, and ids in one block (in bytes); a longer text has a block of its own.
ENCODED_BYTES, BLOCK_BYTES = 1 << 22, 1 << 21
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Pieces of text that a task remembers with their ids; beyond it the memory starts anew.
REMEMBERED = 600_000


#: The signs that byte-level vocabularies use for bytes that don't print, in ascending order from U+0100.
_BYTE_SIGNS = {b: chr(256 + k) for k, b in enumerate([*range(33), *range(127, 161), 173])}


def _kinds(blanks: bytes, signs: bytes) -> np.ndarray:
    """For every byte: 1 for a blank, 2 for a sign that ends a word, 0 otherwise."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)], kinds[list(signs)] = 1, 2
    return kinds


#: Not a sign here is "|", which special tokens hold next to letters.
_KINDS = _kinds(b" \n", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~")
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _cuts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where to cut texts so that their pieces have the same ids as the whole: around blanks, and between a letter and a sign."""
    kinds = _KINDS[data]
    cuts = np.zeros(len(data) + 1, bool)
    blank = kinds == 1
    cuts[1:-1] = blank[1:] != blank[:-1]
    letter = _LETTERS[data]
    # In UTF-8 the letters from U+00C0 to U+00FF are 0xC3 and another byte; two of that range are signs.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts[1:-1] |= (kinds[1:] == 2) & letter[:-1]
    cuts[rows] = True
    return np.flatnonzero(cuts)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space: each distinct piece once, and its ids are put where it stands."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        known, tokenize, other = self._known, self._tokenizer.model.tokenize, []
        for piece in pieces:
            if not piece.isalpha() or not piece.isascii() and max(piece) > "\xff":
                other.append(piece)
                continue
            # Letters only, which the tokenizer lowers one by one: one pre-token, so that the model alone decides.
            low = piece.lower()
            if low not in known:
                found = tokenize(low if low.isascii() else low.encode().decode("latin-1").translate(_BYTE_SIGNS))
                known[low] = array("I", [x.id for x in found]).tobytes()
            known[piece] = known[low]
        for piece, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[piece] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin (one more entry than texts)."""
        data, rows = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        begins = _cuts(data, rows)
        pieces = pa.Array.from_buffers(pa.large_utf8(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(set(distinct).difference(self._known))
        found = [self._known[piece] for piece in distinct]
        sizes = np.array([len(x) for x in found]) // 4
        which = pieces.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which])
        return np.frombuffer(b"".join(found), np.uint32)[places], ends[np.searchsorted(begins, rows)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    return WordEncoder(path)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code: the shortest total of all codes of at most ``max_bits`` bits; 0 for ids that don't occur.

    Package-merge: the ids in order of their counts are merged with pairs of the
    previous merge, once for each bit; how often an id is among the cheapest
    entries is the length of its code.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = merged = counts[used].astype(np.int64)
    is_single = [np.ones(len(used), bool)]
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((single, pairs))
        order = np.argsort(both, kind="stable")
        merged = both[order]
        is_single.append(order < len(single))
    taken = 2 * len(used) - 2
    for flags in reversed(is_single):
        n = int(flags[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for i in order[np.count_nonzero(lengths == 0) :].tolist():
        code <<= int(lengths[i]) - last
        last = int(lengths[i])
        codes[i] = code
        code += 1
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of ``ids`` one after the other as bytes, and the bit at which every ``STRIDE``-th begins."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    if not len(ids):
        return np.zeros(0, np.uint8), begins
    word = begins >> 5
    placed = codes[ids] << (64 - size - (begins & 31)).astype(np.uint64)
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_or.reduceat(placed >> np.uint64(32), first)
    out[word[first] + 1] |= np.bitwise_or.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").view(np.uint8)[: (int(ends[-1]) + 7) // 8], begins[::STRIDE]


def decoding_tables(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value of the next ``MAX_BITS`` bits: the id that they begin with, and the length of its code."""
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (MAX_BITS - lengths[used].astype(np.int64))
    fill = np.zeros((1 << MAX_BITS) - int(spans.sum()), np.uint32)
    return np.concatenate((np.repeat(used, spans).astype(np.uint32), fill)), np.concatenate((np.repeat(lengths[used], spans), fill + 1)).astype(np.int64)


def unpack(bits: np.ndarray, offsets: np.ndarray, n: int, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block, all its stretches advancing together."""
    padded = np.concatenate((bits, np.zeros(STRIDE * MAX_BITS // 8 + 8, np.uint8))).astype(np.uint32)
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    ids, at = np.zeros((len(offsets), STRIDE), np.uint32), offsets.astype(np.int64)
    for k in range(STRIDE):
        value = (window[np.minimum(at >> 3, len(window) - 1)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
        ids[:, k] = tables[0][value]
        at = at + tables[1][value]
    return ids.ravel()[:n]


def _id_kind(vocabulary: int) -> type:
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def _ids(tokenizer: str) -> Callable:
    """doc_id and packed ids of every text, the end included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = _id_kind(word_encoder(tokenizer).vocabulary)
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, begins = word_encoder(tokenizer).encode(batch.column("text"))
            data = np.insert(ids.astype(kind), begins[1:], END_ID)
            ends = (begins + np.arange(len(begins))) * data.itemsize
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed.cast(pa.binary())], ["doc_id", "ids"])

    return run


def _counts(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in slices(batches, "ids", BLOCK_BYTES):
            ids = b"".join(batch.column("ids").to_pylist())
            counts += np.bincount(np.frombuffer(ids, _id_kind(vocabulary)), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    out = np.zeros(vocabulary, np.int64)
    for i, n in encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        out[i] = n
    return out


BLOCKS = "part int, block int, doc_ids array<long>, n_tokens array<long>, offsets array<long>, bits binary"


def _coded(lengths: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, kind = canonical_codes(lengths), _id_kind(len(lengths))
        for block, batch in enumerate(slices(batches, "ids", BLOCK_BYTES)):
            packed = batch.column("ids").to_pylist()
            bits, offsets = pack(np.frombuffer(b"".join(packed), kind), lengths, codes)
            n_tokens = [len(x) // kind().itemsize for x in packed]
            row = {"part": TaskContext.get().partitionId(), "block": block, "doc_ids": batch.column("doc_id").to_pylist(), "n_tokens": n_tokens, "offsets": offsets.tolist(), "bits": bits.tobytes()}
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds, strict=True)], list(row))

    return run


def write_token_file(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text of ``docs`` (doc_id, text), end each with ``END_ID``, and write them to the new folder ``path``.

    ``tokenizer`` is a file of the tokenizers library, readable on every machine.
    Null and empty texts hold the end only. Null ids come first; texts that share
    an id follow each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = store(docs.mapInArrow(_ids(tokenizer), "doc_id long, ids binary"), "token-ids", compression="zstd")
    lengths = code_lengths(_counts(encoded, word_encoder(tokenizer).vocabulary))
    docs.sparkSession.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_coded(lengths), BLOCKS).write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all texts before it), n_tokens and ids (little-endian unsigned 32-bit numbers) of every text."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # Two steps, so that no task scans the blocks of the whole file.
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, x: s + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = parts.withColumn("block", F.lit(0)).select("part", before(F.lit(0)).alias("before_part"))
    starts = sizes.select("part", "block", before("part").alias("in_part")).join(earlier, "part").select("part", "block", (F.col("before_part") + F.col("in_part")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = decoding_tables(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                value = {k: batch.column(k)[row] for k in ("doc_ids", "n_tokens", "offsets", "bits", "start")}
                n, offsets = (np.array(value[k].as_py(), np.int64) for k in ("n_tokens", "offsets"))
                ends = np.cumsum(n)
                ids = unpack(np.frombuffer(value["bits"].as_py(), np.uint8), offsets, int(ends[-1]), tables)
                texts = [ids[e - k : e].tobytes() for e, k in zip(ends.tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [value["doc_ids"].values, pa.array(ends - n + value["start"].as_py()), pa.array(n), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(starts, ["part", "block"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file, and return where each one stands in it with a checksum of its ids."""
    path = run_folder(spark, "token-file")
    write_token_file(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x) for x in batch.column("ids").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_file(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
