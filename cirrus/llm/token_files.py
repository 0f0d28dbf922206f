"""Token-id files: independent zstandard frames with a trailing seek table and checksums.

A file holds whole documents in ascending key order, as little-endian unsigned 32-bit ids. Any
zstandard tool can decompress it; a reader that wants some documents decompresses only their
frames. Layout:

* data frames, each with the ids of one or more documents,
* a skippable frame with the directory: keys, lengths and frame numbers of the documents,
* a skippable frame with the seek table in zstandard's public seekable format: compressed size,
  decompressed size and checksum (low half of XXH64) of every frame.

Tasks may run twice when executors are lost. Each attempt writes a file of its own name, and only
files named in the index, a Parquet table that Spark commits, belong to the result.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import new_shared_folder, read_corpus_table, written
from cirrus.llm.tokens import shared_tokenizer, text_encoder

FRAME_BYTES = 1 << 18  # a frame ends with the document that reaches this size
DIRECTORY_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80  # descriptor flag: entries have checksums
INDEX = "file string, first long, documents long, ids long"
END_OF_TEXT = 1


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file; ``add`` documents in key order, then ``close``."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int]] = []
        self.waiting, self.size = [], 0

    def add(self, key: int, ids: bytes) -> None:
        self.documents.append((key, len(ids) // 4, len(self.frames)))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_BYTES:
            self._end_frame()

    def _write(self, data: bytes, packed: bytes) -> None:
        self.stream.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def _end_frame(self) -> None:
        data = b"".join(self.waiting)
        self._write(data, self.compressor.compress(data))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        directory = self.compressor.compress(np.array(self.documents, "<i8").tobytes())
        self._write(b"", struct.pack("<II", DIRECTORY_MAGIC, len(directory)) + directory)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), CHECKSUMS, FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


def read_token_file(stream, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """``key``, number of ids before it in the file, and ids of each document, or of the ``wanted`` keys only.

    Raises ValueError where a frame does not match its checksum.
    """
    end = stream.size()
    stream.seek(end - 9)
    count, flags, magic = struct.unpack("<IBI", stream.read(9))
    if magic != FOOTER_MAGIC or flags != CHECKSUMS:
        raise ValueError("not a token file with a seek table")
    stream.seek(end - 9 - 12 * count)
    frames = np.frombuffer(stream.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
    starts = np.cumsum(frames[:, 0]) - frames[:, 0]
    stream.seek(int(starts[-1]) + 8)
    documents = np.frombuffer(zstandard.decompress(stream.read(int(frames[-1, 0]) - 8)), "<i8").reshape(-1, 3)
    before = np.cumsum(documents[:, 1]) - documents[:, 1]
    at, data, place = -1, b"", 0
    for (key, length, frame), start in zip(documents.tolist(), before.tolist()):
        if wanted is not None and key not in wanted:
            continue
        if frame != at:
            stream.seek(int(starts[frame]))
            data = zstandard.decompress(stream.read(int(frames[frame, 0])), max_output_size=int(frames[frame, 1]))
            if _checksum(data) != frames[frame, 2]:
                raise ValueError(f"frame {frame} does not match its checksum")
            at, place = frame, int(before[np.searchsorted(documents[:, 2], frame)])
        yield key, start, data[4 * (start - place):4 * (start - place + length)]


def write_token_files(docs: DataFrame, folder: str, definition: Broadcast[str], end: int = END_OF_TEXT) -> DataFrame:
    """Encode ``docs`` (``doc``, a number, and ``text``) into token files below ``folder``; return their index.

    ``folder`` is a path or URI that every executor reaches. Each document ends with id ``end``;
    NULL text counts as empty. Documents are in ascending order over all files. Repeated keys are
    all written; a NULL key counts as the smallest number.
    """
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids.zst"
        writer, last = None, np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                writer = writer or TokenFileWriter(store.open_output_stream(f"{path}/{name}", compression=None))
                for key, ids in zip(part["doc"].tolist(), text_encoder(definition.value).encode(part["text"].tolist())):
                    writer.add(key, ids + last)
        if writer:
            writer.close()
            writer.stream.close()
            keys, sizes, _ = zip(*writer.documents)
            yield pd.DataFrame({"file": [name], "first": [keys[0]], "documents": [len(keys)], "ids": [sum(sizes)]})

    lowest = F.lit(-(1 << 63)).cast("long")
    keyed = docs.select(F.coalesce("doc", lowest).alias("doc"), "text")
    return written(keyed.repartitionByRange("doc").sortWithinPartitions("doc", "text").mapInPandas(write, INDEX), "token-index")


def read_token_files(index: DataFrame, folder: str, wanted: set[int] | None = None) -> DataFrame:
    """``doc``, ``start`` (ids of all documents before it) and ``ids`` of the documents in the files of ``index``.

    With ``wanted`` keys, only the frames that hold them are decompressed.
    """
    start = F.coalesce(F.sum("ids").over(Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = index.select("file", start.alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                rows, size = [], 0
                with store.open_input_file(f"{path}/{file}") as stream:
                    for key, before, ids in read_token_file(stream, wanted):
                        rows.append((key, start + before, ids))
                        size += len(ids)
                        if size > 1 << 24:
                            yield pd.DataFrame(rows, columns=["doc", "start", "ids"])
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=["doc", "start", "ids"])

    # A task per file; the number is given, since Spark would merge partitions this small.
    return files.repartition(max(1, index.count()), "file").mapInPandas(read, "doc long, start long, ids binary")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all stored documents to token files, read the files back, and digest what they hold."""
    folder = new_shared_folder(spark, "token-files")
    docs = read_corpus_table(spark, root, "documents").select(F.col("doc_id").cast("long").alias("doc"), "text")
    index = write_token_files(docs, folder, shared_tokenizer(spark))
    return read_token_files(index, folder).select(
        F.col("doc").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
