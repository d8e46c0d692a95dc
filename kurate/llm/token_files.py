"""Token ids in binary files of independent zstandard frames.

Documents are sorted by id over all files. In a file, each document is a frame of its own: its
token ids and an end id, as little-endian unsigned 32-bit integers. A skippable
frame with the document ids follows, then the seek table of the zstandard
seekable format: for each frame its compressed size, its size, and the low 32 bits of the
content's XXH64. A reader finds a document's frame from the table and
decompresses only that; ordinary zstandard tools still read the whole file.

Every attempt of a task writes a file under a new name, and only files that a finished
task reported are read, so retries and lost executors leave at most unused files.
The folder can be any location that pyarrow can write to. A null text has only the end
id; null document ids come first; repeated rows are written each; an empty table
gives no files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurate.llm.bpe import vocabulary_path
from kurate.llm.storage import saved
from kurate.llm.tokenization import LibraryEncoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(1 << 63)  # stands for a null document id
FILES = "number int, path string, n_docs long, n_tokens long"


def _location(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


class Writer:
    """One file, written frame by frame."""

    def __init__(self, path: str):
        files, inner = _location(path)
        files.create_dir(inner.rpartition("/")[0], recursive=True)
        self.stream = files.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.ids: list[int] = []
        self.table: list[bytes] = []

    def add(self, doc_id: int, content: bytes) -> None:
        frame = self.compressor.compress(content)
        self.stream.write(frame)
        self.ids.append(doc_id)
        self.table.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = self.compressor.compress(np.array(self.ids, "<i8").tobytes())
        self.stream.write(struct.pack("<II", SKIPPABLE, len(ids)) + ids)
        table = b"".join([*self.table, struct.pack("<III", len(ids) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)])
        footer = struct.pack("<IBI", len(self.table) + 1, HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)
        self.stream.close()


class Reader:
    """Documents of one file, by place."""

    def __init__(self, path: str):
        files, inner = _location(path)
        self.file = files.open_input_file(inner)
        size = self.file.size()
        n_frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(self.file.read_at(12 * n_frames, size - 9 - 12 * n_frames), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:, 1].astype(np.int64), table[:, 2]
        self.ends = np.cumsum(table[:, 0].astype(np.int64))
        self.decompressor = zstandard.ZstdDecompressor()
        last = int(table[-1, 0])
        held = self.file.read_at(last - 8, int(self.ends[-1]) - last + 8)
        self.ids = np.frombuffer(self.decompressor.decompress(held, max_output_size=8 * n_frames), "<i8")

    def content(self, place: int) -> bytes:
        """The bytes of the document at ``place``, checked against its checksum."""
        start = int(self.ends[place - 1]) if place else 0
        frame = self.file.read_at(int(self.ends[place]) - start, start)
        content = self.decompressor.decompress(frame, max_output_size=int(self.sizes[place]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[place]:
            raise ValueError(f"frame {place} is damaged")
        return content

    def find(self, doc_id: int) -> list[bytes]:
        """All documents with this id."""
        first, stop = np.searchsorted(self.ids, [doc_id, doc_id + 1])
        return [self.content(i) for i in range(first, stop)]


def write_token_files(
    docs: DataFrame, target: str, vocabulary: str, folder: str | None = None, end_id: int = 0, n_files: int | None = None
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into files under ``target``. Returns a row for
    each file: ``number`` in order of document ids, ``path``, ``n_docs``, ``n_tokens``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = LibraryEncoder(vocabulary_path(vocabulary, folder))
        end = end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId()
        path, writer, n_tokens = f"{target}/{number:06d}-{uuid.uuid4().hex}.zst", None, 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                writer = writer or Writer(path)
                writer.add(int(doc_id), ids + end)
                n_tokens += len(ids) // 4 + 1
        if writer:
            writer.close()
            yield pd.DataFrame({"number": [number], "path": [path], "n_docs": [len(writer.ids)], "n_tokens": [n_tokens]})

    n_files = n_files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange(n_files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return saved(ordered.select("doc_id", "text").mapInPandas(write, FILES))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document in ``files``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids' bytes)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                reader = Reader(path)
                n_tokens = reader.sizes[: len(reader.ids)] // 4
                yield pd.DataFrame({
                    "doc_id": reader.ids,
                    "start": start + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                    "ids_crc32": [zlib.crc32(reader.content(i)) for i in range(len(reader.ids))],
                })

    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = saved(files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")))
    spread = placed.repartition(max(1, files.count()))
    found = spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
