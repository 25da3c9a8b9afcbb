"""Chunks of documents that exchange packed arrays with buckets of hashes.

Counting or matching billions of words or text windows as one row each would
spend most of its time on row overhead.  Here a *chunk* is one row holding some
megabytes of documents.  A chunk asks about its distinct hashes by sending one
packed, sorted array to each *bucket* (a range of hashes), and a bucket answers
each chunk with one small array in the same order.  Spark shuffles the arrays,
so work spreads evenly: a very common hash reaches its bucket once per chunk.

Chunks live in a stored table, so a lost executor costs one re-read, and every
later step sees the same chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.words import give_back_memory, slices, text_bytes
from roadcast.session import scratch_path

CHUNK_BYTES = 8 << 20
#: Text bytes per bucket of hashes; with more input there are more buckets, not larger ones.
BUCKET_BYTES = 12 << 20

CHUNK = "chunk bigint, n_bytes bigint, ids array<bigint>, flags array<boolean>, sizes array<bigint>, text binary, rest binary"
PIECE = "bucket bigint, chunk bigint, kind int, keys binary, vals array<binary>"
REPLY = "chunk bigint, kind int, bucket bigint, vals binary"

_CHUNK_ARROW = pa.schema([
    ("chunk", pa.int64()), ("n_bytes", pa.int64()), ("ids", pa.list_(pa.int64())), ("flags", pa.list_(pa.bool_())),
    ("sizes", pa.list_(pa.int64())), ("text", pa.binary()), ("rest", pa.binary())])
PIECE_ARROW = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("kind", pa.int32()), ("keys", pa.binary()),
                         ("vals", pa.list_(pa.binary()))])
REPLY_ARROW = pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int64()), ("vals", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes, least significant first, without the planes that are all zero."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), dtype=np.uint8)
    width = data[0]
    if n and width:
        planes = pa.decompress(memoryview(data)[1:], n * width, "zstd", asbytes=True)
        out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, n).T
    return out.view(np.uint64).reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted distinct keys as their count and the packed steps between them."""
    return len(keys).to_bytes(8, "little") + pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data[8:], int.from_bytes(data[:8], "little")), dtype=np.uint64)


def write_chunks(docs: DataFrame, label: str, flag: Column | None = None, chunk_bytes: int = CHUNK_BYTES,
                 with_rest: bool = False) -> tuple[DataFrame, int]:
    """Store ``docs`` (``doc_id``, ``text``) as a table of chunks; return it and its bytes of text.

    ``flag`` is an optional boolean column kept with each document, and
    ``with_rest`` keeps all columns but the text, whatever their names.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, label)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       (F.lit(False) if flag is None else F.coalesce(flag, F.lit(False))).alias("flag"),
                       *([F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")] if with_rest else []))
    rows.mapInArrow(lambda batches: _to_chunks(batches, chunk_bytes), CHUNK).write.parquet(path)
    chunks = spark.read.schema(CHUNK).parquet(path)
    return chunks, chunks.agg(F.sum("n_bytes")).first()[0] or 0


def _to_chunks(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    part, seq, held, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for piece in slices(batch, "text", chunk_bytes // 4):
            held.append(piece)
            size += text_bytes(piece.column("text"))[1][-1]
            if size >= chunk_bytes:
                yield _chunk(held, part << 32 | seq)
                held, size, seq = [], 0, seq + 1
    if held:
        yield _chunk(held, part << 32 | seq)


def _chunk(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held)
    data, bounds = text_bytes(table.column("text"))
    packed = pa.Codec("zstd", compression_level=5).compress(pa.py_buffer(data), asbytes=True) if len(data) else b""
    return pa.RecordBatch.from_pydict({
        "chunk": [number], "n_bytes": [len(data)],
        "ids": pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()),
                                        table.column("doc_id").combine_chunks()),
        "flags": pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()),
                                          table.column("flag").combine_chunks()),
        "sizes": [np.diff(bounds)], "text": [packed],
        "rest": [_stored(table.select(["rest"])) if "rest" in table.column_names else None]}, schema=_CHUNK_ARROW)


def _stored(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


class Chunk:
    """One chunk row, unpacked: document ids, flags, and the texts end to end with their bounds."""

    def __init__(self, row: dict):
        self.number, self.ids = row["chunk"], row["ids"]
        self.flags = np.array(row["flags"], dtype=bool)
        self.bounds = np.concatenate([[0], np.cumsum(np.array(row["sizes"], dtype=np.int64))]).astype(np.int64)
        self.stored, n = row["rest"], row["n_bytes"]
        self.data = np.frombuffer(pa.decompress(row["text"], n, "zstd", asbytes=True) if n else b"", np.uint8)

    def rest(self) -> pa.Table:
        """The other columns of the documents, if the chunk was stored with them."""
        column = pa.ipc.open_stream(self.stored).read_all().column("rest").combine_chunks()
        return pa.Table.from_arrays(column.flatten(), names=[f.name for f in column.type])


def rows_of(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for i in range(table.num_rows):
        yield table.slice(i, 1).to_pylist()[0]


def bucket_bits(n_bytes: int) -> int:
    """How many leading bits of a hash name its bucket."""
    return max(3, (max(1, n_bytes // BUCKET_BYTES) - 1).bit_length())


def cut(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted ``keys`` fall into, and where each one's keys begin (one position more)."""
    at = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    ends = np.append(at, len(keys))
    full = np.flatnonzero(np.diff(ends))
    return full, np.append(ends[full], len(keys))


def pieces(chunk: int, kind: int, keys: np.ndarray, bits: int, *vals: np.ndarray,
           names: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket with this chunk's sorted ``keys`` and, for each key, one entry (or column) of every ``vals`` array.

    ``names`` are sent instead of the keys, where a bucket knows them by shorter, equally sorted numbers.
    """
    full, at = cut(keys, bits)
    keys = keys if names is None else names
    return pa.RecordBatch.from_pydict({
        "bucket": full.astype(np.int64), "chunk": np.full(len(full), chunk, np.int64),
        "kind": np.full(len(full), kind, np.int32),
        "keys": pa.array([pack_sorted(keys[i:j]) for i, j in zip(at, at[1:])], pa.binary()),
        "vals": pa.array([[pack(v[..., i:j].ravel()) for v in vals] for i, j in zip(at, at[1:])], pa.list_(pa.binary()))},
        schema=PIECE_ARROW)


def sums_by_bucket(steps: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """Running sums of ``steps`` that begin anew in each bucket of ``keys``."""
    full, at = cut(keys, bits)
    sums = np.cumsum(steps, dtype=np.uint64)
    return sums - np.repeat((sums - steps)[at[:-1]], np.diff(at))


def answers(table: pa.Table, kind: int, keys: np.ndarray, bits: int, rows: int = 1) -> np.ndarray:
    """The values that the buckets returned for this chunk's ``keys``, in the order of the keys; ``rows`` for each key."""
    out = np.zeros((rows, len(keys)), dtype=np.uint64)
    full, at = cut(keys, bits)
    where = dict(zip(full.tolist(), zip(at[:-1].tolist(), at[1:].tolist())))
    for k, bucket, vals in zip(*(table.column(c).to_pylist() for c in ("kind", "bucket", "vals"))):
        if k == kind:
            i, j = where[bucket]
            out[:, i:j] = unpack(vals, rows * (j - i)).reshape(rows, -1)
    return out if rows > 1 else out[0]


def gathered(table: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray, list[np.ndarray]]:
    """All pieces of a bucket: their rows, where each begins, and all keys and values end to end."""
    rows = table.select(["bucket", "chunk", "kind"]).to_pylist()
    keys = [unpack_sorted(x) for x in table.column("keys").to_pylist()]
    vals = [[unpack(v, len(k)) for v in x] for x, k in zip(table.column("vals").to_pylist(), keys)]
    return rows, np.cumsum([0, *map(len, keys)]), np.concatenate(keys), [np.concatenate(v) for v in zip(*vals)]


def replies(rows: list[dict], at: np.ndarray, vals: np.ndarray) -> pa.Table:
    """One row per piece with the values of its keys (one, or a column), addressed to its chunk."""
    return pa.Table.from_pydict({
        **{c: [r[c] for r in rows] for c in ("chunk", "kind", "bucket")},
        "vals": pa.array([pack(vals[..., i:j].ravel()) for i, j in zip(at, at[1:])], pa.binary())}, schema=REPLY_ARROW)


def with_replies(chunks: DataFrame, told: DataFrame,
                 function: Callable[[Chunk, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to each chunk and the replies addressed to it."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = pa.concat_tables([function(Chunk(r), right) for r in rows_of(left)])
        give_back_memory()
        return out

    return chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(run, schema)


def ask(chunks: DataFrame, function: Callable[[Chunk], Iterable[pa.RecordBatch]]) -> DataFrame:
    """The pieces that each chunk sends before any reply."""
    def run(batches):
        for batch in batches:
            for row in rows_of(batch):
                yield from function(Chunk(row))
                give_back_memory()

    return chunks.mapInArrow(run, PIECE)

