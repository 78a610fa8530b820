"""Token ids in seekable files: one zstandard frame per document.

A file is a row of independent frames, each with its own checksum: the ids of
one document as little-endian unsigned 32-bit integers.  One more frame holds
the ``doc_id`` of each, as 64-bit integers.  A skippable frame with the seek
table ends the file (the public seekable format of zstandard), so plain
decompressors read it too, and a reader of a few documents decompresses only
theirs.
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
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.documents import stored
from jobsignal.llm.encoding import IDS, encode, unit_ids
from jobsignal.sources.tables import own_scratch_folder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
CHECKSUMS = 0x80
NO_ID = -(2**63)  # stands for a null doc_id


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; Hadoop's names of S3 are known.

    Raises ValueError for a scheme that files cannot be written to from Python.
    """
    scheme, colon, rest = uri.partition(":")
    name = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    if colon and name not in ("file", "s3", "gs", "gcs", "hdfs", "viewfs", "abfs", "abfss"):
        raise ValueError(f"token files cannot be written to {scheme}: {uri}")
    return fs.FileSystem.from_uri(f"{name}:{rest}" if colon else uri)


class TokenFileWriter:
    def __init__(self, uri: str):
        store, path = open_store(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), checksum(data)))

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self._frame(ids)

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, dtype="<i8").tobytes())
        table = np.array(self.frames, dtype=ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.frames), CHECKSUMS, SEEKABLE))
        self.out.close()


class TokenFile:
    """Reads single documents of a file; ``doc_ids`` lists them in order."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        at = size - FOOTER.size - count * ENTRY.itemsize
        self.frames = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, at), dtype=ENTRY)
        self.starts = np.append(0, np.cumsum(self.frames["packed"].astype(np.int64)))
        self.decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.frame(count - 1), dtype="<i8")

    def frame(self, k: int) -> bytes:
        packed, size, expected = self.frames[k].tolist()
        data = self.decompressor.decompress(self.file.read_at(packed, int(self.starts[k])), max_output_size=size)
        if len(data) != size or checksum(data) != expected:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, k: int) -> np.ndarray:
        """Token ids of the ``k``-th document."""
        return np.frombuffer(self.frame(k), dtype=IDS)

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, spec: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    ``spec`` defines the tokenizer; ``end_id`` ends each document.  A null text
    is an empty one, null identifiers come first, and repeated rows are written
    each.  Returns the written files in order: ``part``, ``file``,
    ``n_documents``, ``n_tokens``.  A file counts only if it is listed, so what
    lost or repeated tasks leave in ``folder`` is never read.  A task holds one
    text with its ids at a time, however long.  Fails before any text is read if
    Python cannot write to ``folder``.
    """
    open_store(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, end = unit_ids(spec), np.array([end_id], dtype=IDS).tobytes()
        part, writer, tokens = TaskContext.get().partitionId(), None, 0
        uri = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer = writer or TokenFileWriter(uri)
                ids = encode(text, units) + end
                writer.add(doc_id, ids)
                tokens += len(ids) // IDS.itemsize
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [part], "file": [uri], "n_documents": [len(writer.doc_ids)], "n_tokens": [tokens]})

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(write, "part int, file string, n_documents long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """What the listed files hold: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` for each document."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["file"], batch["start"], strict=True):
                file, rows = TokenFile(uri), []
                for k, doc_id in enumerate(file.doc_ids.tolist()):
                    data = file.frame(k)
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(data) // IDS.itemsize, zlib.crc32(data)))
                    start += len(data) // IDS.itemsize
                file.close()
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, spec: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files in the scratch folder and read them back.

    The files are removed when this process exits.
    """
    folder = own_scratch_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, spec, end_id))
