"""Storage of token ids as length-delimited, checksummed records, with an index for shuffled reads.

A record is framed as in TFRecord, but with zlib's CRC-32. All integers are little-endian::

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload
    payload = int64 doc_id | uint8 has_id | uint8 bytes per id (2 or 4) | token ids

A folder contains the record files under ``shards/`` and a Parquet table ``index`` with each
record's ``doc_id``, ``shard``, ``offset``, ``n_bytes`` and ``n_tokens``. Every task attempt writes
to a unique file name, and Spark commits the index last. Readers use the index, so they never see
files from failed or duplicate attempts. The folder may be on any file system that ``pyarrow.fs``
supports, and must be shared by all executors.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.errors import CartlakeError
from cartlake.llm.batches import CHUNK_BYTES, Batches, chunks, map_batches
from cartlake.llm.corpus import select_clean_texts
from cartlake.llm.frames import stored, with_prefix_sum
from cartlake.llm.tokenizing import ID_TYPE, Vocabulary
from cartlake.session import shuffle_partitions
from cartlake.sources import paths
from cartlake.sources.tables import MARK_SUCCESS

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_MASK_OFFSET = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_bytes long, n_tokens long"


class CorruptRecord(CartlakeError):
    """Raised when a record file is truncated or fails checksum validation."""


def write_records(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> None:
    """Write one record per row to a new ``folder``, with one file per ``doc_id`` range partition.

    Files in name order hold the documents in ascending ``doc_id``; null ids sort last, and ties are
    broken by text hash. A null or empty text produces a record with only the end token. Texts are
    sorted before tokenization, so token ids are computed once and never shuffled.
    """
    spark = docs.sparkSession
    if paths.matches(spark, f"{folder}/index/part-*"):
        raise CartlakeError(f"{folder} already holds records")
    folder = paths.to_absolute_uri(spark, folder)
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_docs = (
        select_clean_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    index = map_batches(
        sorted_docs,
        lambda batches: _write_shard(batches, vocabulary, folder),
        _INDEX_SCHEMA,
    )
    index.write.options(**MARK_SUCCESS).mode("append").parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index containing each record's shard and byte offset."""
    if not paths.is_complete(spark, f"{folder}/index"):
        raise CartlakeError(f"no write of records into {folder} has finished")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for every record by scanning each shard sequentially.

    ``start`` is the token count of all earlier records, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt or truncated file fails the job with :class:`CorruptRecord`.
    """
    folder = paths.to_absolute_uri(spark, folder)
    shards = stored(
        read_index(spark, folder).groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    )
    shards = with_prefix_sum(shards, ["shard"], F.col("n"), "start")

    def scan_shards(batches: Batches) -> Iterator[tuple[int | None, int, bytes]]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = _resolve_shard_path(folder, shard["shard"])
            start = shard["start"]
            with file_system.open_input_stream(path, buffer_size=CHUNK_BYTES) as file:
                while start < shard["start"] + shard["n"]:
                    doc_id, ids = _read_record(file, path)
                    yield doc_id, start, ids
                    start += len(ids) // ID_TYPE.itemsize

    return map_batches(
        shards.repartition(shuffle_partitions(spark)),
        lambda batches: _batch_records(scan_shards(batches), "start"),
        "doc_id long, start long, ids binary",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read ``doc_id``, ``draw`` and ``ids`` for every record, in a random order set by ``seed``.

    Rows are sorted by ascending ``draw``. Only the index is shuffled, and each record is then
    fetched by its offset.
    """
    folder = paths.to_absolute_uri(spark, folder)
    index = read_index(spark, folder).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )

    def fetch_records(batches: Batches) -> Iterator[tuple[int | None, int, bytes]]:
        file_system, shards_dir = _resolve_shard_path(folder, "")
        entries = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            with file_system.open_input_file(shards_dir + shard) as file:
                for entry in shard_entries:
                    record_bytes = file.read_at(entry["n_bytes"], entry["offset"])
                    doc_id, ids = _read_record(pa.BufferReader(record_bytes), shard)
                    yield doc_id, entry["draw"], ids

    return map_batches(
        index.orderBy("draw", "shard", "offset"),
        lambda batches: _batch_records(fetch_records(batches), "draw"),
        "doc_id long, draw long, ids binary",
    )


def masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, since a plain CRC is weak on data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def _encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max() < 1 << 16 else 4
    header = _HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + ids.astype(f"<u{bytes_per_id}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _read_record(file: pa.NativeFile, file_name: str) -> tuple[int | None, bytes]:
    def read_and_verify(size: int) -> bytes:
        data = file.read(size)
        if file.read(_CHECKSUM.size) != masked_checksum(data):
            raise CorruptRecord(f"{file_name} is cut short or fails a checksum")
        return data

    payload = read_and_verify(*_LENGTH.unpack(read_and_verify(_LENGTH.size)))
    doc_id, has_id, bytes_per_id = _HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_HEADER.size)
    return doc_id if has_id else None, ids.astype(ID_TYPE).tobytes()


def _write_shard(batches: Batches, vocabulary: Vocabulary, folder: str) -> Batches:
    chunk_iter = chunks(batches)
    chunk = next(chunk_iter, None)
    if chunk is None:
        return
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    file_system, path = _resolve_shard_path(folder, shard)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as file:
        while chunk is not None:
            ids, token_offsets = vocabulary.encode(chunk["text"])
            doc_spans = zip(chunk["doc_id"].to_pylist(), pairwise(token_offsets))
            records = [
                _encode_record(doc_id, ids[start:end])
                for doc_id, (start, end) in doc_spans
            ]
            sizes = np.array([len(record) for record in records])
            byte_offsets = file.tell() + np.cumsum(sizes) - sizes
            file.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": pa.repeat(shard, len(records)),
                    "offset": byte_offsets,
                    "n_bytes": sizes,
                    "n_tokens": np.diff(token_offsets),
                }
            )
            chunk = next(chunk_iter, None)


def _batch_records(
    records: Iterable[tuple[int | None, int, bytes]], position_col: str
) -> Batches:
    schema = pa.schema(
        {"doc_id": pa.int64(), position_col: pa.int64(), "ids": pa.binary()}
    )
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record[-1])
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)


def _resolve_shard_path(folder: str, shard: str) -> tuple[FileSystem, str]:
    uri = quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    file_system, path = FileSystem.from_uri(uri)
    return file_system, f"{path}/shards/{shard}"
