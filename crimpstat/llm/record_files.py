"""Token ids in length-delimited binary record files, with an index for shuffled reads.

A record is framed as

    length of the payload    unsigned 64-bit
    masked checksum of those 8 bytes    unsigned 32-bit
    payload
    masked checksum of the payload    unsigned 32-bit

all little-endian. The checksum is CRC-32, rotated right by 15 bits plus a
constant, so that a payload that itself holds checksums is still guarded. A payload is a
flag byte (1: the document has an id), the bytes per token id (2 or 4), the
document id (signed 64-bit) and the token ids (unsigned).

Documents are sorted over the files by ascending id. Each task writes a file
of its own name; the index table, which Spark commits once, names the files
that count. A file left by a task that was lost or ran twice is never read.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimpstat.llm.common import lookup, read_table
from crimpstat.llm.tokens import tokenizer_path, worker_encoder
from crimpstat.session import new_output_dir

MASK_DELTA = 0xA282EAD8
HEAD, TAIL, DOC = "<QI", "<I", "<?Bq"
END_ID = 0
INDEX_SCHEMA = ("part int, file string, doc_id long, offset long, n_bytes long, "
                "start_in_file long, n_tokens long")
RECORD_SCHEMA = "part int, doc_id long, start_in_file long, n_tokens long, ids binary"
BATCH_BYTES = 8_000_000


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(TAIL, masked(length)) + payload + struct.pack(TAIL, masked(payload))


def read_frame(stream) -> bytes | None:
    """The next payload of an open file, or None at its end; damaged records raise."""
    head = stream.read(struct.calcsize(HEAD))
    if not head:
        return None
    if len(head) < struct.calcsize(HEAD):
        raise ValueError("record cut off in its length")
    length, check = struct.unpack(HEAD, head)
    if masked(head[:8]) != check:
        raise ValueError("damaged record length")
    payload, tail = stream.read(length), stream.read(struct.calcsize(TAIL))
    if len(payload) < length or len(tail) < struct.calcsize(TAIL) or struct.unpack(TAIL, tail)[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def open_folder(uri: str):
    """File system and path of a shared folder given as a path or URI."""
    from pyarrow import fs

    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), uri


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None,
                  doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every document, write record files below ``folder`` and return their index.

    One index row per document: file, byte offset and length of its record,
    and the place of its ids within the file. Null and empty texts hold the
    end id only. Rows with an equal or null id are written one by one, nulls
    first. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    data = f"{folder.rstrip('/')}/records"

    def write(batches):
        import uuid

        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        system, top = open_folder(data)
        system.create_dir(top, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.rec"
        encoder = worker_encoder(tokenizer_path(tokenizer))
        end = struct.pack("<I", end_id)
        offset = start = 0
        with system.open_output_stream(f"{top}/{name}") as out:
            for batch in batches:
                rows = []
                for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encoder.encode(value.as_py()) + end
                    record = frame(_payload(key, ids))
                    out.write(record)
                    rows.append((part, name, key, offset, len(record), start, len(ids) // 4))
                    offset += len(record)
                    start += len(ids) // 4
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], INDEX_NAMES)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    path = f"{folder.rstrip('/')}/index"
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


INDEX_NAMES = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
INDEX_TYPES = [pa.int32(), pa.string(), *[pa.int64()] * 5]
RECORD_NAMES = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
RECORD_TYPES = [pa.int32(), *[pa.int64()] * 3, pa.binary()]


def _record_batches(records):
    """Arrow batches of bounded size from (part, document id, start, ids)."""
    rows, size = [], 0
    for part, key, start, ids in records:
        rows.append((part, key, start, len(ids) // 4, ids))
        size += len(ids)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), RECORD_TYPES)], RECORD_NAMES)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), RECORD_TYPES)], RECORD_NAMES)


def _payload(key: int | None, ids: bytes) -> bytes:
    """Token ids take two bytes each where all are small enough."""
    values = np.frombuffer(ids, "<u4")
    short = values.max(initial=0) < 1 << 16
    return struct.pack(DOC, key is not None, 2 if short else 4, key or 0) + (values.astype("<u2").tobytes() if short else ids)


def _document(payload: bytes) -> tuple[int | None, bytes]:
    """Document id and 32-bit token ids of a payload."""
    has_id, width, key = struct.unpack_from(DOC, payload)
    ids = payload[struct.calcsize(DOC):]
    return key if has_id else None, np.frombuffer(ids, "<u2").astype("<u4").tobytes() if width == 2 else ids


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the files an index names, read front to back with all checks."""
    data = f"{folder.rstrip('/')}/records"

    def read(batches):
        system, top = open_folder(data)

        def records():
            for batch in batches:
                for part, name in zip(batch["part"].to_pylist(), batch["file"].to_pylist()):
                    start = 0
                    with system.open_input_stream(f"{top}/{name}", buffer_size=1 << 20) as stream:
                        while (payload := read_frame(stream)) is not None:
                            key, ids = _document(payload)
                            yield part, key, start, ids
                            start += len(ids) // 4
        yield from _record_batches(records())

    # The list of files is tiny, so Spark would hand it to one task unless told how many to use.
    tasks = max(1, index.agg(F.count_distinct("file")).first()[0])
    files = index.select("part", "file").distinct().repartition(tasks, "part")
    return files.mapInArrow(read, RECORD_SCHEMA)


def read_shuffled(index: DataFrame, folder: str, seed: int) -> DataFrame:
    """Every record once, in an order drawn from ``seed``, by seeking to indexed offsets."""
    data = f"{folder.rstrip('/')}/records"

    def read(batches):
        system, top = open_folder(data)
        files = {}

        def records():
            for batch in batches:
                for row in batch.to_pylist():
                    if row["file"] not in files:
                        if len(files) >= 64:
                            files.popitem()[1].close()
                        files[row["file"]] = system.open_input_file(f"{top}/{row['file']}")
                    stream = files[row["file"]]
                    stream.seek(row["offset"])
                    key, ids = _document(read_frame(stream))
                    yield row["part"], key, row["start_in_file"], ids
        yield from _record_batches(records())
        for stream in files.values():
            stream.close()

    draw = F.xxhash64(F.lit(seed), "file", "offset")
    return (index.withColumn("draw", draw).repartitionByRange("draw").sortWithinPartitions("draw")
            .drop("draw").mapInArrow(read, RECORD_SCHEMA))


def file_starts(index: DataFrame) -> DataFrame:
    """Token ids in all files before each file; one row per file."""
    per_file = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as record files, read them back and describe each record.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (checksum of its ids).
    """
    folder = new_output_dir(spark, "token-records")
    index = write_records(read_table(spark, data_dir, "documents"), folder)
    return (read_records(index, folder).join(lookup(file_starts(index)), "part")
            .select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"),
                    "n_tokens", F.crc32("ids").alias("ids_crc32")))
