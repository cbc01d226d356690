"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory of shards and a Parquet ``manifest`` that lists them. All numbers are
little-endian.

- ``NAME.records`` holds one frame per document. A frame consists of the payload length (8 bytes),
  the masked CRC-32 of that length (4), the payload, and the masked CRC-32 of the payload (4).
- A payload consists of a has-id flag (1 byte), the document id (8) and the token width in bytes
  (1), followed by the tokens.
- ``NAME.index`` is a single frame. For each record it stores the frame offset, the frame size and
  the number of preceding tokens in the shard (8 bytes each).

Every task attempt writes to a unique file name, and only shards in the manifest are read. A lost
executor or a speculative task can therefore leave an orphaned file, but never a corrupt dataset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annals.llm.arrays import chunk_by_size
from annals.llm.runtime import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    Columns,
    map_batches,
    select_texts,
)
from annals.llm.tokens import encoder_for, broadcast_tokenizer
from annals.session import overriding
from annals.sources.folders import Directory

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_STRUCT = struct.Struct("<?qB")
_INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("size", "<i8"), ("start", "<i8")])
# Added to the rotated CRC to avoid degenerate checksums over data with embedded checksums.
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 4 << 20

_SHARD_SCHEMA = "shard int, name string, n_records bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecord(ValueError):
    """Raised when a frame is truncated or fails checksum verification."""


def write_records(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the records in ``doc_id`` order.

    A null text is treated as empty, so its record contains only ``end_id``. Null ids sort last,
    rows with the same id are ordered by text hash, and duplicate rows are preserved. Empty input
    produces an empty dataset. ``path`` must be shared by all executors and must not already
    contain a dataset.
    """
    spark = documents.sparkSession
    target = Directory(spark, path)
    order = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    # Salt with the source partition id so that a heavily duplicated row can span several shards.
    texts = select_texts(documents).withColumn("origin", F.spark_partition_id())
    ordered = (
        texts.repartitionByRange(*order, "origin")
        .drop("origin")
        .sortWithinPartitions(*order)
    )
    write = partial(
        _write_shard, target.uri, broadcast_tokenizer(spark, tokenizer_path), end_id
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = map_batches(ordered, write, _SHARD_SCHEMA).withColumn("start", start)
    with overriding(spark, SHUFFLE_CLEANUP_CONF):
        manifest.write.parquet((target / "manifest").path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every shard sequentially and verify all checksums.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). Corrupt data raises ``CorruptRecord``.
    """
    source = Directory(spark, path)
    return map_batches(
        _read_manifest(source), partial(_scan_shards, source.uri), _DOCUMENT_SCHEMA
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return the rows of ``read_records`` in a pseudorandom order determined by ``seed``.

    Only the index entries are shuffled. Each record is then fetched by its offset.
    """
    source = Directory(spark, path)
    schema = "name string, offset bigint, size bigint, start bigint"
    entries = map_batches(
        _read_manifest(source), partial(_scan_indexes, source.uri), schema
    )
    shuffled = entries.orderBy(F.xxhash64(F.lit(seed), "start"), "start")
    return map_batches(shuffled, partial(_fetch_records, source.uri), _DOCUMENT_SCHEMA)


def encode_frame(payload: bytes) -> bytes:
    length = _LENGTH_STRUCT.pack(len(payload))
    return b"".join((length, _masked_crc(length), payload, _masked_crc(payload)))


def read_frame(stream: pa.NativeFile) -> bytes:
    """Read the frame at the current stream position and return its payload."""

    def read_verified(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size or stream.read(_CHECKSUM_STRUCT.size) != _masked_crc(data):
            raise CorruptRecord("a frame is cut short or does not match its checksum")
        return data

    return read_verified(*_LENGTH_STRUCT.unpack(read_verified(_LENGTH_STRUCT.size)))


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _read_manifest(source: Directory) -> DataFrame:
    reader = source.spark.read.schema(f"{_SHARD_SCHEMA}, start bigint")
    return reader.parquet((source / "manifest").path).repartition(
        int(source.spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _write_shard(
    uri: str, tokenizer: Broadcast[str], end_id: int, batches: Batches
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
    encoded = encoder_for(tokenizer.value).documents(
        chain([first_batch], batches), end_id
    )
    index, offset, n_tokens = [], 0, 0
    with fs.open_output_stream(
        f"{root}/{name}.records", buffer_size=_BUFFER_BYTES
    ) as stream:
        for doc_id, ids in encoded:
            width = 2 if ids.max() < 1 << 16 else 4
            header = _HEADER_STRUCT.pack(doc_id is not None, doc_id or 0, width)
            size = stream.write(
                encode_frame(header + ids.astype(f"<u{width}").tobytes())
            )
            index.append((offset, size, n_tokens))
            offset, n_tokens = offset + size, n_tokens + len(ids)
    with fs.open_output_stream(f"{root}/{name}.index") as stream:
        stream.write(encode_frame(np.array(index, _INDEX_ENTRY_DTYPE).tobytes()))
    yield {
        "shard": [shard],
        "name": [name],
        "n_records": [len(index)],
        "n_tokens": [n_tokens],
    }


def _scan_shards(uri: str, batches: Batches) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{root}/{shard['name']}"
        index = _read_index(fs, path)
        with fs.open_input_stream(
            f"{path}.records", buffer_size=_BUFFER_BYTES
        ) as stream:
            for chunk in chunk_by_size(index["size"], _BUFFER_BYTES):
                starts = index["start"][chunk] + shard["start"]
                yield _decode_records([read_frame(stream) for _ in starts], starts)


def _scan_indexes(uri: str, batches: Batches) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        index = _read_index(fs, f"{root}/{shard['name']}")
        yield {
            "name": pa.repeat(shard["name"], len(index)),
            "offset": index["offset"],
            "size": index["size"],
            "start": index["start"] + shard["start"],
        }


def _fetch_records(uri: str, batches: Batches) -> Iterator[Columns]:
    """Fetch each chunk's records shard by shard and yield them in the requested order."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for chunk in chunk_by_size(batch["size"].to_numpy(), _BUFFER_BYTES):
            entries, payloads = batch[chunk], {}
            locations = [
                (entry["name"], entry["offset"]) for entry in entries.to_pylist()
            ]
            for name, shard_locations in groupby(
                sorted(locations), key=lambda loc: loc[0]
            ):
                with fs.open_input_file(f"{root}/{name}.records") as stream:
                    for _, offset in shard_locations:
                        stream.seek(offset)
                        payloads[name, offset] = read_frame(stream)
            yield _decode_records(
                [payloads[loc] for loc in locations], entries["start"].to_numpy()
            )


def _read_index(fs: FileSystem, path: str) -> np.ndarray:
    with fs.open_input_stream(f"{path}.index") as stream:
        return np.frombuffer(read_frame(stream), _INDEX_ENTRY_DTYPE)


def _decode_records(payloads: Iterable[bytes], starts: np.ndarray) -> Columns:
    columns = {"doc_id": [], "start": starts, "n_tokens": [], "ids": []}
    for payload in payloads:
        has_id, doc_id, width = _HEADER_STRUCT.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER_STRUCT.size)
        columns["doc_id"].append(doc_id if has_id else None)
        columns["n_tokens"].append(len(ids))
        columns["ids"].append(ids.astype("<u4").tobytes())
    return columns
