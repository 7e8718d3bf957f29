"""Token ids of a corpus as bit-packed blocks that can be read at any place."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplerank.llm.tokens import encoder

BLOCK_IDS = 1 << 18
BLOCKS = "shard int, block int, first_id long, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary"


def id_bits(vocabulary: int) -> int:
    """Bits that every id below ``vocabulary`` fits in."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest bit first."""
    as_bytes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return as_bytes[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(as_bytes, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from place ``start`` up to ``end`` of a packed block, read from their own bytes only."""
    first_byte = start * bits // 8
    raw = np.frombuffer(packed, np.uint8)[first_byte : -(-end * bits // 8)]
    out = np.zeros((end - start, 4), np.uint8)
    if bits % 8 == 0:
        out[:, : bits // 8] = raw.reshape(-1, bits // 8)
    else:
        skip = start * bits - first_byte * 8
        every = np.unpackbits(raw, bitorder="little")[skip : skip + (end - start) * bits].reshape(-1, bits)
        out[:] = np.packbits(np.pad(every, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
    return out.view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer)
    bits = id_bits(max(encode.tokenizer.get_vocab_size(), end_id + 1))
    end = np.array([end_id], "<u4").tobytes()
    shard, block, first = TaskContext.get().partitionId(), 0, 0
    doc_ids, ends, payload = [], [], []

    def flush() -> pa.RecordBatch:
        nonlocal block, first
        ids = np.frombuffer(b"".join(payload), "<u4")
        row = [shard, block, first, len(ids), bits, list(doc_ids), list(ends), pack_ids(ids, bits)]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        block, first = block + 1, first + len(ids)
        doc_ids.clear(), ends.clear(), payload.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in BLOCKS.split(", ")])

    for batch in batches:
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encode.encode(text.as_py())
            doc_ids.append(key)
            payload.append(ids + end)
            ends.append((ends[-1] if ends else 0) + len(ids) // 4 + 1)
            if ends[-1] >= BLOCK_IDS:
                yield flush()
    if doc_ids:
        yield flush()


def write_token_file(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids to ``folder`` in ascending ``doc_id`` order.

    The format is a Parquet table of blocks. A block holds whole documents, one
    after another, each closed by ``end_id``: their ids in as few bits as the
    vocabulary needs, and the place where each document ends. Blocks follow each
    other by ``shard`` and ``block``; ``first_id`` is the number of ids before a
    block in its shard. A null text is a document of ``end_id`` alone. Rows that
    repeat a ``doc_id`` stay side by side. An empty table gives a file without blocks.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, tokenizer, end_id), BLOCKS).write.parquet(folder)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = [0, *row["ends"][:-1]]
            ids = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "shard": pa.array([row["shard"]] * len(starts), pa.int32()),
                "in_shard": pa.array([row["first_id"] + s for s in starts], pa.int64()),
                "n_tokens": pa.array([e - s for s, e in zip(starts, row["ends"])], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, row["ends"])], pa.int64()),
            })


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token file back: per document its ``start`` among all ids, ``n_tokens`` and the CRC-32 of its ids."""
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(_digests, "doc_id long, shard int, in_shard long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select("doc_id", (F.col("before") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(spark: SparkSession, folder: str, doc_id: int) -> list[int]:
    """The ids of one document, unpacked from its place in the one block that holds it."""
    row = spark.read.schema(BLOCKS).parquet(folder).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).first()
    if row is None:
        raise KeyError(doc_id)
    at = row.doc_ids.index(doc_id)
    return unpack_ids(row.packed, row.bits, row.ends[at - 1] if at else 0, row.ends[at]).tolist()
