"""Pack tokenized documents into fixed-length training sequences by minimum bin slack.

A sequence is filled with the combination of available piece lengths that
leaves the least room, found by a subset-sum over a bitset, and the combination
is then removed. All pieces of one length are alike, so a combination is applied
as often as the supply allows before the next search. The search therefore
works on a histogram with one entry per length up to the capacity, whatever the
corpus size, and the pieces themselves are placed by Spark.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimpstat.llm.common import read_table, saved
from crimpstat.llm.tokens import ID_TYPE, KEPT_WORDS, tokenizer_path, worker_encoder

CAPACITY = 1024
END_ID = 2
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, "
                "part int, nth long")
PLAN_SCHEMA = "length long, first long, last long, copies long, first_sequence long, first_offset long"
BATCH_BYTES = 8_000_000


def fullest(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """The fullest combination that holds the longest available length, as (length, copies).

    Longer lengths are tried first and kept where sums tie, which leaves the
    short, flexible ones for later sequences.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    room = capacity - lengths[0]
    reach, full, steps = 1, 1 << room, []
    keep = (1 << room + 1) - 1
    for n in lengths:
        left = min(counts[n] - (n == lengths[0]), room // n)
        block = 1
        while left > 0 and not reach & full:
            take = min(block, left)
            steps.append((n, take, reach))
            reach |= reach << n * take & keep
            left -= take
            block *= 2
        if reach & full:
            break
    filled = reach.bit_length() - 1
    used = {lengths[0]: 1}
    for n, take, before in reversed(steps):
        if not before >> filled & 1:
            used[n] = used.get(n, 0) + take
            filled -= n * take
    return list(used.items())


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Slots for every piece: which pieces of a length go to which sequences and offsets.

    Rows (length, first, last, copies, first sequence, first offset): the
    pieces number first to last of that length fill consecutive sequences,
    ``copies`` in each.
    """
    counts, given = dict(histogram), dict.fromkeys(histogram, 0)
    rows, sequence = [], 0
    while any(counts.values()):
        chosen = fullest(counts, capacity)
        times = min(counts[n] // copies for n, copies in chosen)
        offset = 0
        for n, copies in chosen:
            rows.append((n, given[n], given[n] + times * copies - 1, copies, sequence, offset))
            given[n] += times * copies
            counts[n] -= times * copies
            if not counts[n]:
                del counts[n]
            offset += n * copies
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text", kept_words: int = KEPT_WORDS) -> DataFrame:
    """Ids of every document, cut into pieces of at most ``capacity`` where longer.

    Only a document's first piece may be shorter than the capacity. ``nth``
    numbers the pieces of one length within the task ``part`` that made them.
    """

    def cut(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder = worker_encoder(tokenizer_path(tokenizer), kept_words)
        end = struct.pack("<I", end_id)
        nth = np.zeros(capacity + 1, np.int64)
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                 pa.int32(), pa.int64()]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        import zlib

        rows, size = [], 0
        for batch in batches:
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(value.as_py()) + end
                total = len(ids) // ID_TYPE.itemsize
                start, stop, piece = 0, total % capacity or capacity, 0
                while start < total:
                    own = ids[start * 4:stop * 4]
                    rows.append((key, piece, start, stop - start, own, zlib.crc32(own), part,
                                 int(nth[stop - start])))
                    nth[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, PIECE_SCHEMA))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
         end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text", kept_words: int = KEPT_WORDS) -> DataFrame:
    """One row per piece with its ids, its sequence and its offset there.

    ``kept_words`` bounds the words whose ids a worker remembers: fewer take less memory and more time.
    Null and empty texts are packed as their end id alone, repeated rows each
    on their own, and an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id, doc_id, text, kept_words), "token-pieces")
    made = pieces.groupBy("length", "part").agg(F.count("*").alias("made"))
    # One entry per length, at most `capacity` of them.
    histogram = {r["length"]: r["n"] for r in
                 made.groupBy("length").agg(F.sum("made").alias("n")).collect()}
    # Each length needs fewer rows than fit a sequence, so the plan has a fixed bound too.
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = made.select("length", "part", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("base"))
    number = F.col("base") + F.col("nth")
    turn = F.col("number") - F.col("first")
    return (pieces.join(bases, ["length", "part"]).withColumn("number", number)
            .join(F.broadcast(plan), "length")
            .where(F.col("number").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids", "ids_crc32",
                    (F.col("first_sequence") + F.floor(turn / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + turn % F.col("copies") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: where each piece lies, and its ids' checksum."""
    return pack(read_table(spark, data_dir, "documents")).drop("ids")
