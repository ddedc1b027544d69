"""Token-id files that readers can open in the middle.

A file is a series of independent Zstandard frames followed by a seek table,
in the public seekable layout (a skippable frame that ends the file and lists
each frame's compressed size, plain size and checksum).  Each frame but the
last holds the ids of whole documents as little-endian unsigned 32-bit
integers; the last holds the documents' ids and lengths.  A reader takes the
seek table and the last frame, then decompresses only frames with documents
that it wants, checking each against its checksum.

Files are written in ascending doc_id order, one per range of doc_ids.  Each
task attempt writes a file of its own name and the returned file table names
those that count, so a task that is repeated after a lost executor leaves at
most an unused file behind.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize, run_dir

END_ID = 2
FRAME_BYTES = 1 << 20       # plain size at which a frame is closed, at a document's end
CACHED_WORDS = 1_000_000    # per Python worker
LONGEST_CACHED = 64
BETWEEN = "\x01"             # separates words that are encoded together; a text that holds it is encoded as a whole
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable layout
INDEX = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("null_id", "?")])

_encoders: dict[str, "WordEncoder"] = {}


class _Known(dict):
    """Ids of encoded words; a missing word is noted in ``new``."""

    def __init__(self) -> None:
        super().__init__({"": b""})
        self.new: list[str] = []

    def __missing__(self, word: str) -> bytes:
        self.new.append(word)
        self[word] = b""
        return b""


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across spaces.

    Such a text's ids are those of its space-separated parts in turn, so each
    part is encoded once and then looked up.  New parts are encoded together,
    with a control character between them whose id tells them apart.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known = Tokenizer.from_file(path), _Known()
        self.mark = self._ids(BETWEEN)
        if len(self.mark) != 1:
            raise ValueError(f"{path} has no single id for the character between words")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if BETWEEN in text:
            return self._ids(text).tobytes()
        parts = text.replace("\n", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known = _Known()
        known = self.known
        found = list(map(known.__getitem__, parts))
        if known.new:
            new, known.new = known.new, []
            ids = self._ids(f" {BETWEEN} ".join(new))
            ends, data, start = np.flatnonzero(ids == self.mark[0]) * 4, ids.tobytes(), 0
            for word, end in zip(new, [*ends.tolist(), len(data)]):
                known[word] = data[start:end]
                start = end + 4
            found = list(map(known.__getitem__, parts))
            for word in new:
                if len(word) > LONGEST_CACHED:
                    del known[word]
        return b"".join(found)


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _located(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents' ids into one file."""

    def __init__(self, out) -> None:
        self.out, self.pack = out, zstandard.ZstdCompressor(level=3)
        self.held, self.size, self.frames, self.index = [], 0, [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.index.append((doc_id or 0, len(ids) // 4, doc_id is None))
        if self.size >= FRAME_BYTES:
            self._frame(b"".join(self.held))

    def _frame(self, data: bytes) -> None:
        packed = self.pack.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._frame(b"".join(self.held))
        self._frame(np.array(self.index, INDEX).tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads chosen documents of one file, decompressing only their frames."""

    def __init__(self, uri: str) -> None:
        store, path = _located(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        n, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError(f"{uri} has no seek table")
        table = np.frombuffer(self.file.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.frames, self.starts = table, np.concatenate([[0], np.cumsum(table[:, 0])])
        self.index = np.frombuffer(self.frame(n - 1), INDEX)
        self.ends = np.cumsum(self.index["n_tokens"].astype(np.int64)) * 4
        self.plain = np.concatenate([[0], np.cumsum(table[:-1, 1])])

    def frame(self, i: int) -> bytes:
        packed, plain, checksum = (int(x) for x in self.frames[i])
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[i])), max_output_size=plain)
        if len(data) != plain or _checksum(data) != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def rows(self, places: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in the file, its ids) of the documents at the given places, or of all."""
        held, data = -1, b""
        for i in range(len(self.index)) if places is None else places:
            doc_id, n, null = self.index[i]
            start = int(self.ends[i]) - 4 * int(n)
            if n:
                k = int(np.searchsorted(self.plain, start, side="right")) - 1
                if k != held:
                    held, data = k, self.frame(k)
                start_in = start - int(self.plain[k])
                yield None if null else int(doc_id), start // 4, data[start_in:start_in + 4 * int(n)]
            else:
                yield None if null else int(doc_id), start // 4, b""

    def documents(self, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
        """The ids of the wanted documents that this file holds."""
        places = np.flatnonzero(np.isin(self.index["doc_id"], list(doc_ids)) & ~self.index["null_id"])
        return {doc_id: np.frombuffer(ids, "<u4") for doc_id, _, ids in self.rows(places)}


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode each document's whole text and write the ids below ``folder``, a folder all executors share.

    Needs columns ``doc_id`` and ``text``; others are ignored.  A null text is
    empty: the document then consists of ``end_id`` alone, which closes every
    document.  Null doc_ids come first; repeated rows are all written.  Returns
    the file table: ``part`` (files in order), ``file``, ``n_docs``, ``n_tokens``
    and ``start`` (ids in all files before it).  An empty input gives no files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = out = None
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    uri = f"{folder}/{part:06d}-{uuid.uuid4().hex}.zst"
                    store, path = _located(uri)
                    store.create_dir(os.path.dirname(path), recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    writer = FrameWriter(out)
                writer.add(doc_id, encoder.encode(text.as_py() or "") + end)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [uri], "n_docs": [len(writer.index)],
                                              "n_tokens": [sum(x[1] for x in writer.index)]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(write, "part int, file string, n_docs long, n_tokens long"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` as bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])
        for batch in batches:
            for uri, first in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows, size = [], 0
                for doc_id, start, ids in FrameReader(uri).rows():
                    rows.append((doc_id, first + start, ids))
                    size += len(ids)
                    if size > 8 * FRAME_BYTES or len(rows) >= 10_000:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def encode_and_report(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files and report each from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``.  The tokenizer's file defaults to one in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(documents, run_dir(documents.sparkSession, "tokens"), path)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and report what the files hold."""
    return encode_and_report(read_corpus(spark, tables_dir, "documents"))
