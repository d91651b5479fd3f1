"""Binary token files: every id takes only the bits that the vocabulary needs.

A file holds the documents of one range of ids, in ascending order:

    blocks   ids, ``bits`` bits each, most significant bit first, in blocks of BLOCK ids
    index    document ids (int64), null flags (uint8), first token of each document (int64),
             byte offset of each block (int64)
    footer   documents, tokens, blocks, bits, index position (5 int64) and MAGIC

A reader finds a document's blocks from the index and unpacks only those.
Files are written through the file system that the path names, under a new name for
each attempt. The manifest lists those of finished tasks, so a lost or
repeated task leaves no file that is read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import stored, with_run_offsets
from cityweather.llm.text import lean, text_chunks
from cityweather.llm.tokens import ENCODE_BYTES, encoder

MAGIC = b"TOKBITS1"
BLOCK = 1 << 13
#: ids unpacked at a time when a whole file is read
READ_IDS = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, the last byte filled with zero bits."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :].ravel()).tobytes()


def unpack_bits(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f">u{bits // 8}", count=count).astype("<u4")
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


class TokenFileWriter:
    """Writes one file; the ids wait in memory only until a block is full."""

    def __init__(self, path: str, vocab_size: int):
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(name)
        self.bits = max(1, (vocab_size - 1).bit_length())
        self.rest = np.zeros(0, dtype=np.uint32)
        self.docs: list[np.ndarray] = []
        self.nulls: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.blocks: list[int] = []
        self.tokens = self.written = 0

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.written)
        self.written += self.out.write(pack_bits(ids, self.bits))

    def add(self, docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.docs.append(docs.fill_null(0).to_numpy())
        self.nulls.append(docs.is_null().to_numpy(zero_copy_only=False).astype(np.uint8))
        self.counts.append(counts)
        self.tokens += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) - len(ids) % BLOCK
        for first in range(0, full, BLOCK):
            self._block(ids[first : first + BLOCK])
        self.rest = ids[full:]

    def close(self) -> tuple[int, int]:
        if len(self.rest):
            self._block(self.rest)
        counts = np.concatenate(self.counts)
        for part in (np.concatenate(self.docs), np.concatenate(self.nulls), np.cumsum(counts) - counts, np.array(self.blocks, dtype=np.int64)):
            self.out.write(part.tobytes())
        self.out.write(np.array([len(counts), self.tokens, len(self.blocks), self.bits, self.written], dtype="<i8").tobytes() + MAGIC)
        self.out.close()
        return len(counts), self.tokens


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        footer = self.file.read_at(40 + len(MAGIC), size - 40 - len(MAGIC))
        if footer[40:] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        n, self.tokens, blocks, self.bits, at = np.frombuffer(footer[:40], dtype="<i8").tolist()
        index = self.file.read_at(n * 17 + blocks * 8, at)
        self.docs = np.frombuffer(index, dtype="<i8", count=n)
        self.nulls = np.frombuffer(index, dtype=np.uint8, count=n, offset=8 * n).astype(bool)
        self.starts = np.append(np.frombuffer(index, dtype="<i8", count=n, offset=9 * n), self.tokens)
        self.blocks = np.append(np.frombuffer(index, dtype="<i8", count=blocks, offset=17 * n), at)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents in places ``first`` to ``last`` - 1, read from their blocks alone."""
        begin, end = int(self.starts[first]), int(self.starts[last])
        if begin == end:
            return np.zeros(0, dtype="<u4")
        low, high = begin // BLOCK, (end - 1) // BLOCK + 1
        data = self.file.read_at(int(self.blocks[high] - self.blocks[low]), int(self.blocks[low]))
        known = min(high * BLOCK, self.tokens) - low * BLOCK
        return unpack_bits(data, known, self.bits)[begin - low * BLOCK : end - low * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, plain: bool = False) -> DataFrame:
    """Tokenise all texts into files under ``path``, in ascending order of ``doc_id``, nulls first.

    Null and empty texts hold just the end id. With ``plain``, special tokens written out in a
    text are encoded as ordinary text. Returns the manifest: run, file,
    n_docs, n_tokens and first_token, the number of tokens in earlier files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, units, out = TaskContext.get().partitionId(), encoder(tokenizer, plain), None
        name = f"{path}/{run:06d}-{uuid.uuid4().hex}.tok"
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text"), ENCODE_BYTES):
                out = out or TokenFileWriter(name, units.vocab_size)
                ids, counts = units.encode(data, offsets)
                out.add(batch.column("doc_id").slice(first, len(counts)), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if out:
            n_docs, n_tokens = out.close()
            yield pa.RecordBatch.from_pylist([{"run": run, "file": name, "n_docs": n_docs, "n_tokens": n_tokens, "first_token": 0}])

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = ordered.mapInArrow(lean(write), "run bigint, file string, n_docs bigint, n_tokens bigint, first_token bigint")
    return with_run_offsets(stored(manifest, "manifest"), "run", "first_token", "n_tokens")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (tokens before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, first = TokenFile(row["file"]), 0
                while first < len(file.docs):
                    last = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + READ_IDS, side="right")) - 1)
                    ids, cuts = file.ids(first, last), file.starts[first : last + 1] - file.starts[first]
                    checks = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.docs[first:last], mask=file.nulls[first:last]),
                            pa.array(file.starts[first:last] + row["first_token"]),
                            pa.array(np.diff(cuts)),
                            pa.array(checks, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    first = last

    # one file a task: the manifest itself is one small row per file
    files = manifest.select("file", "first_token").repartition(max(1, manifest.count()))
    return files.mapInArrow(lean(read), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
