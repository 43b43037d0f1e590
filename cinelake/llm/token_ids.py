"""Token ids of a corpus in fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary. A block is one row of
a Parquet table, so it can lie in any store that Spark writes: the packed ids
of whole documents in ascending id order, the documents' ends, and the number
of ids before the block. As eight ids always fill whole bytes, numpy can
unpack any stretch of a block without reading what comes before it.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.words import text_slices
from cinelake.sources.workspace import run_folder

BLOCK_SCHEMA = "part int, block int, bits int, first bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, ids binary"
INDEX_SCHEMA = "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
#: Pieces joined into one text for the tokenizer, and bytes of text encoded at a time: what the tokenizer returns takes far more memory than the ids.
JOINED, CALL_BYTES = 256, 1 << 18
#: Text bytes of a block; the more text, the more of its pieces repeat.
BLOCK_BYTES = 8 << 20
#: Ids whose single bits are held at a time; a multiple of 8, so that they fill whole bytes.
STRIP = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    data, parts = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4), []
    for k in range(0, len(ids), STRIP):
        single = np.unpackbits(data[k : k + STRIP], axis=1, bitorder="little")
        parts.append(np.packbits(single[:, :bits], bitorder="little").tobytes())
    return b"".join(parts)


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a block, reading only the bytes that hold them."""
    a = start // 8
    raw = np.frombuffer(packed, np.uint8)[a * bits : -(-stop // 8) * bits]
    if bits in (8, 16, 32):
        return raw.view(f"<u{bits // 8}")[start - a * 8 : stop - a * 8].astype(np.uint32)
    out = np.zeros(stop - a * 8, np.uint32)
    for k in range(0, len(out), STRIP):
        part = out[k : k + STRIP]
        single = np.unpackbits(raw[k // 8 * bits : (k + STRIP) // 8 * bits], bitorder="little")[: len(part) * bits].reshape(-1, bits)
        part[:] = (single.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)
    return out[start - a * 8 :]


class Encoder:
    """Encodes Arrow columns of text with a tokenizer of the tokenizers library.

    A byte-level tokenizer never joins what lies on both sides of a place
    where white space follows a visible character. Such texts are cut there
    and each different piece is encoded once per call, which gives the same
    ids for a fraction of the work. Others encode each text as it is.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        before = json.loads(definition).get("pre_tokenizer") or {}
        plain = self.tokenizer.normalizer is None and before.get("type") == "ByteLevel"
        self.pieces = plain and not before.get("add_prefix_space") and before.get("use_regex", True)
        if self.pieces:  # each character of a token stands for one byte
            vocab = self.tokenizer.get_vocab()
            self.width = np.zeros(max(vocab.values()) + 1, np.int64)
            self.width[list(vocab.values())] = [len(t) for t in vocab]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        call, size = [], 0
        for k, text in enumerate(texts):
            call.append(text)
            size += len(text)
            if size >= CALL_BYTES or k == len(texts) - 1:
                out += [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(call, add_special_tokens=False)]
                call, size = [], 0
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and each text's number of ids; NULL counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.pieces:
            each = self._ids(texts.to_pylist())
            return np.concatenate([np.zeros(0, np.uint32), *each]), np.array([len(x) for x in each], np.int64)
        data, ends, pieces = _pieces(texts)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = pieces.dictionary_encode()
        flat, counts = self._distinct(coded.dictionary)
        begins = np.cumsum(counts) - counts
        codes = coded.indices.to_numpy()
        n = counts[codes]
        upto = np.concatenate([[0], np.cumsum(n)])
        # An Arrow column holds less than 2^31 bytes, and so fewer ids.
        at = np.repeat((begins[codes] - upto[:-1]).astype(np.int32), n)
        at += np.arange(upto[-1], dtype=np.int32)
        return flat[at], np.diff(upto[ends])

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each different piece; those that start with a space and end visibly are encoded many at a time."""
        joins = pc.match_substring_regex(pieces, r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$").to_numpy(zero_copy_only=False)
        many, single = pieces.filter(pa.array(joins)), pieces.filter(pa.array(~joins)).to_pylist()
        texts = many.to_pylist()
        ids = np.concatenate([np.zeros(0, np.uint32), *self._ids(["".join(texts[i : i + JOINED]) for i in range(0, len(texts), JOINED)])])
        piece_ends = np.cumsum(pc.binary_length(many).to_numpy(zero_copy_only=False))
        token_ends = np.searchsorted(np.cumsum(self.width[ids]), piece_ends, side="right")
        alone = self._ids(single)
        counts = np.zeros(len(pieces), np.int64)
        counts[joins] = np.diff(token_ends, prepend=0)
        counts[~joins] = [len(x) for x in alone]
        flat, begins = np.zeros(counts.sum(), np.uint32), np.cumsum(counts) - counts
        flat[np.repeat(joins, counts)] = ids
        for begin, x in zip(begins[~joins], alone):
            flat[begin : begin + len(x)] = x
        return flat, counts


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The texts' bytes, the number of pieces up to each text's start and end, and the pieces.

    A cut lies before a space or line feed that follows a visible ASCII
    character or a two-byte character from U+00C0 on; none of these is white space.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = np.flatnonzero((data == 32) | (data == 10))
    before, second = data[np.maximum(space - 1, 0)], data[np.maximum(space - 2, 0)]
    visible = (before > 32) & (before < 127) | (before >= 0x80) & (second >= 0xC3) & (second < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[space[visible]] = cut[offsets] = True
    at = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])
    return data, np.searchsorted(at, offsets), pieces


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_blocks(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Packed blocks of the token ids of ``docs`` (doc_id, text), each text followed by ``end_id``.

    Rows come in ascending doc_id order by (part, block); ``first`` counts the
    ids before the block within its part. NULL and empty texts have the end id
    alone; rows without an id come last, repeated rows follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every thread would hold memory of its own
        encoder, part, first = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for k, batch in enumerate(text_slices(batches, size=BLOCK_BYTES)):
            ids, counts = encoder.encode(batch["text"])
            ends = np.cumsum(counts + 1)
            closed = np.full(ends[-1], end_id, np.uint32)
            inside = np.ones(ends[-1], bool)
            inside[ends - 1] = False
            closed[inside] = ids
            row = {"part": part, "block": k, "bits": encoder.bits, "first": first, "n_tokens": len(closed), "doc_ids": batch["doc_id"].to_pylist(), "ends": ends, "ids": pack(closed, encoder.bits)}
            first += len(closed)
            yield pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

    order = F.col("doc_id").asc_nulls_last()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(blocks, BLOCK_SCHEMA)


BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("ids", pa.binary()),
])
INDEX_ARROW = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def write_token_ids(docs: DataFrame, tokenizer_file: str, path: str | None = None, end_id: int = 0) -> str:
    """Write the packed blocks of ``docs`` to ``path``, or to a new shared folder; returns the folder."""
    path = path or run_folder(docs.sparkSession, "llm-token-ids")
    encode_blocks(docs, tokenizer_file, end_id).write.parquet(path)
    return path


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, bits, first, packed = (batch[c][row].as_py() for c in ("part", "bits", "first", "ids"))
            doc_ids, ends = batch["doc_ids"][row].values, batch["ends"][row].values.to_numpy()
            starts = np.concatenate([[0], ends[:-1]])
            ids = unpack(packed, bits, 0, int(ends[-1])).astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(ends), pa.int32()), doc_ids, pa.array(first + starts), pa.array(ends - starts), pa.array(crc, pa.int64())], schema=INDEX_ARROW)


def document_index(blocks: DataFrame) -> DataFrame:
    """Per document of stored ``blocks``: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # One row for each file written, so few enough for one task and for every executor.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = blocks.mapInArrow(_index, INDEX_SCHEMA).join(F.broadcast(before), "part")
    return rows.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
