"""Token sequences in a fixed random order, as shards of equal records.

Documents are encoded, joined with an end token and cut into sequences of equal length. A
keyed Feistel network permutes the sequence numbers: it mixes the two halves of a number in
rounds, and numbers that leave the range are mixed again until they fall into it
(cycle-walking). So every sequence has its own slot in the order, computed from its number
alone. Each shard holds the records of consecutive slots, so slot s lies in shard
s // per_shard at byte (s % per_shard) * stride, and reading can resume anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.bpe import Encoder
from kassa.llm.texts import portions, stored

LENGTH = 2_048
PER_SHARD = 1_024
#: Sequences that are compressed together on their way.
BLOCK = 32
ROUNDS = 6


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where each of the ``numbers`` below ``count`` goes; no two go to the same slot."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64) | np.uint64(1)
    placed = numbers.astype(np.uint64)
    walking = np.arange(len(placed))
    while len(walking):
        left, right = placed[walking] >> half, placed[walking] & mask
        for k in keys:
            mixed = (right + k) * k
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        placed[walking] = (left << half) | right
        walking = walking[placed[walking] >= count]
    return placed.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, end_token: int, length: int = LENGTH) -> DataFrame:
    """The texts' tokens as blocks of sequences: ``task``, ``block``, ``n`` sequences, and
    their tokens (uint16, little-endian), compressed. Each task joins the documents it reads;
    its last sequence is filled up with end tokens."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.uint16(end_token).tobytes()

    def cut(batches):
        from pyspark import TaskContext

        encoder, packer, task = Encoder.of(definition.value), zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId()
        held, number, size = b"", 0, 2 * length * BLOCK

        def block(tokens: bytes) -> pa.RecordBatch:
            columns = [task], [number], [len(tokens) // (2 * length)], [packer.compress(tokens)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)], names=["task", "block", "n", "tokens"])

        for batch in batches:
            for part in portions(batch.column("text")):
                encoded = (np.frombuffer(ids, "<i4").astype("<u2").tobytes() for ids in encoder.ids(part))
                held += b"".join(ids + end for ids in encoded if ids)
                whole = len(held) // size * size
                for at in range(0, whole, size):
                    yield block(held[at : at + size])
                    number += 1
                held = held[whole:]
        if held:
            yield block(held + end * (-len(held) // 2 % length))

    return docs.select("text").mapInArrow(cut, "task int, block int, n int, tokens binary")


def training_shards(docs: DataFrame, tokenizer: str, end_token: int, key: int = 1, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """``shard``, ``first_slot``, ``n`` records, ``stride`` (bytes of a record) and ``records``
    of all texts of ``docs`` in training order.

    ``tokenizer`` is the path of a BPE file with fewer than 65,536 tokens. Null and empty
    texts add nothing; an empty table gives no shards. The last shard may be shorter. Write
    the result as a table: a reader that has done k sequences goes on with shard
    k // per_shard.
    """
    blocks = stored(sequences(docs, tokenizer, end_token, length))
    per_task = blocks.groupBy("task").agg(F.sum("n").alias("total"))
    before = {r["task"]: r["total"] for r in per_task.collect()}  # one number a task
    starts, count = {}, 0
    for task in sorted(before):
        starts[task], count = count, count + before[task]
    sent = docs.sparkSession.sparkContext.broadcast(starts)

    def spread(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for task, block, n, packed in zip(*(batch.column(c).to_pylist() for c in ("task", "block", "n", "tokens")), strict=True):
                tokens = unpacker.decompress(packed)
                to = slots(sent.value[task] + block * BLOCK + np.arange(n), count, key)
                records = [tokens[k : k + 2 * length] for k in range(0, len(tokens), 2 * length)]
                yield pa.RecordBatch.from_arrays([pa.array(to // per_shard), pa.array(to), pa.array(records, pa.binary())], names=["shard", "slot", "record"])

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        shard, first = table.column("shard")[0].as_py(), table.column("slot")[0].as_py()
        records = b"".join(table.column("record").to_pylist())
        return pa.table({"shard": [shard], "first_slot": [first], "n": pa.array([len(table)], pa.int32()), "stride": pa.array([2 * length], pa.int32()), "records": [records]})

    rows = blocks.mapInArrow(spread, "shard long, slot long, record binary")
    return rows.groupBy("shard").applyInArrow(gather, "shard long, first_slot long, n int, stride int, records binary")
