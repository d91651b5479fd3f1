"""Pack documents into training sequences of one fixed length: concatenate, then cut.

All documents stand in one long row of tokens, which is cut every ``length``
tokens, so only the very last sequence has padding. The place of a document in
that row needs two passes and no shuffle of tokens. The first pass tokenises
and keeps running totals per task; the second adds the totals of earlier tasks.

Null and empty texts are documents with just the end token. Repeated rows are
packed once each. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import stored, with_run_offsets
from cityweather.llm.text import lean, text_chunks
from cityweather.llm.tokens import ENCODE_BYTES, encoder, id_dtype


def ragged(values: np.ndarray, stops: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A binary column whose row i is the bytes of ``values`` up to ``stops[i]``, from the stop before."""
    ends = np.concatenate([[0], stops]).astype(np.int64) * values.itemsize
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(stops), [None, pa.py_buffer(ends), pa.py_buffer(values)])
    return column.cast(kind)


def tokenize(
    docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", plain: bool = False
) -> DataFrame:
    """Token ids of every whole text, each followed by ``end_id``.

    With ``plain``, special tokens written out in a text are encoded as ordinary text.

    Output: id_column, ids (binary, little-endian, 2 bytes an id for vocabularies
    up to 65,536 and else 4), doc_tokens, run (the task) and position, the
    number of tokens before the document in its run.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, position, units = TaskContext.get().partitionId(), 0, encoder(tokenizer, plain)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), ENCODE_BYTES):
                ids, counts = units.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                stops = np.cumsum(counts + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(counts)),
                        ragged(ids, stops, pa.binary()),
                        pa.array(counts + 1),
                        pa.array(np.full(len(counts), run)),
                        pa.array(position + stops - counts - 1),
                    ],
                    names=[id_column, "ids", "doc_tokens", "run", "position"],
                )
                position += int(stops[-1])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        lean(encode), f"`{id_column}` {kind}, ids binary, doc_tokens bigint, run bigint, position bigint"
    )


def place_tokens(tokens: DataFrame) -> DataFrame:
    """Turn positions within runs into positions in the one row of all tokens."""
    return with_run_offsets(stored(tokens, "tokens"), "run", "position", "doc_tokens")


def cut_pieces(placed: DataFrame, length: int, vocab_size: int, id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Cut placed documents at every multiple of ``length``.

    One row per piece: id_column, start (tokens of the document before it),
    length, ids_crc32 (checksum of the ids as little-endian 32-bit integers),
    doc_tokens, sequence_id, offset within the sequence and, if asked for, ids.
    """
    dtype = id_dtype(vocab_size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            size = batch.column("doc_tokens").to_numpy()
            first = position // length
            pieces = (position + size - 1) // length - first + 1
            row = np.repeat(np.arange(len(size)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
            begin = np.maximum(sequence * length, position[row])
            end = np.minimum((sequence + 1) * length, (position + size)[row])
            texts = batch.column("ids")
            parts, checks = [], np.empty(len(row), dtype=np.int64)
            current, ids = -1, np.zeros(0, dtype=dtype)
            for i, (r, a, b) in enumerate(zip(row.tolist(), (begin - position[row]).tolist(), (end - position[row]).tolist(), strict=True)):
                if r != current:
                    current, ids = r, np.frombuffer(texts[r].as_buffer(), dtype=dtype)
                checks[i] = zlib.crc32(ids[a:b].astype("<u4"))
                if with_ids:
                    parts.append(ids[a:b].tobytes())
            columns = [
                batch.column(id_column).take(pa.array(row)),
                pa.array(begin - position[row]),
                pa.array(end - begin),
                pa.array(checks),
                pa.array(size[row]),
                pa.array(sequence),
                pa.array(begin - sequence * length),
            ]
            names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns, names = [*columns, pa.array(parts, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = placed.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return placed.select(id_column, "ids", "doc_tokens", "position").mapInArrow(lean(cut), schema + (", ids binary" if with_ids else ""))


def pack_sequences(placed: DataFrame, length: int, vocab_size: int, pad_id: int) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens without padding, and ``length`` ids.

    Windows that lie within one batch of neighbouring documents are cut there.
    Only boundary records, the parts of windows that reach over a batch's edge,
    are shuffled to be joined.
    """
    dtype = id_dtype(vocab_size)

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            order = np.argsort(position)
            ends = (position + batch.column("doc_tokens").to_numpy())[order]
            gaps = np.flatnonzero(position[order][1:] != ends[:-1]) + 1
            rows: list[tuple[int, int, bytes]] = []
            for run in np.split(order, gaps) if len(order) else []:
                ids = np.frombuffer(b"".join(batch.column("ids")[int(i)].as_buffer() for i in run), dtype=dtype)
                at, stop = int(position[run[0]]), int(position[run[0]]) + len(ids)
                begin = at
                while begin < stop:
                    end = min((begin // length + 1) * length, stop)
                    rows.append((begin // length, begin % length, ids[begin - at : end - at].tobytes()))
                    begin = end
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                names=["sequence_id", "offset", "ids"],
            )

    width = length * dtype.itemsize
    cut = stored(placed.select("ids", "doc_tokens", "position").mapInArrow(lean(window), "sequence_id bigint, offset bigint, ids binary"), "windows")
    whole = F.octet_length("ids") == width
    parts = cut.where(~whole).groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
    pad = F.lit(int(pad_id).to_bytes(dtype.itemsize, "little") * length)
    return cut.where(whole).select("sequence_id", "ids").unionByName(joined).select(
        "sequence_id",
        (F.octet_length("ids") / dtype.itemsize).cast("bigint").alias("n_tokens"),
        F.substring(F.concat("ids", pad), 1, width).alias("ids"),
    )
