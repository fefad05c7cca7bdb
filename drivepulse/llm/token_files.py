"""Token-id files of fixed bit width, with random access by document.

A file holds the ids of consecutive documents, each document closed by an end
id.  Every id takes the fewest bits that fit the vocabulary, packed in blocks
of ``BLOCK_IDS`` ids.  Layout, all integers little-endian 64-bit::

    b"IDSPACK1"   bits per id   ids per block
    packed blocks
    byte offset of each block, and of the end of the last one
    doc_id of each document
    index of each document's first id, and the number of ids
    number of offsets   number of documents   number of ids

A null text counts as empty and has only its end id.  Rows without a doc_id
are placed first, as -1.  An empty table makes no file.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drivepulse.llm.ordering import bucket_of, bucket_starts
from drivepulse.llm.piece_cache import PieceCache
from drivepulse.session import new_work_dir
from drivepulse.sources.tables import read_table

MAGIC = b"IDSPACK1"
BLOCK_IDS = 1 << 16
HEAD = 24
END_ID = 2


class ByteEncoder:
    """Encodes texts with a byte-level vocabulary, each distinct space-led word once.

    The vocabulary's pattern always cuts before a space that a visible
    character follows, so ids of the pieces between such places add up to
    the ids of the text.
    """

    pieces = re.compile(r" (?=\S)")
    other_spaces = re.compile(r" (?!\S)")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.inner = PieceCache(lambda piece: self._ids(" " + piece))
        self.leads = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.leads[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.frombuffer(self._ids(text), "<u4")
        if self.other_spaces.search(text):
            first, *rest = self.pieces.split(text)
            parts = map(self.inner.__getitem__, rest)
        else:
            first, *rest = text.split(" ")
            parts = list(map(self.inner.get, rest))
            new = [i for i, ids in enumerate(parts) if ids is None]
            for i, ids in zip(new, self._learn([rest[i] for i in new])):
                parts[i] = ids
        return np.frombuffer(b"".join([self._ids(first), *parts]), "<u4")

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode new words in one call; a token that starts with a space starts the next word."""
        if not words:
            return []
        ids = self._ids(" " + " ".join(words))
        places = (4 * np.flatnonzero(self.leads[np.frombuffer(ids, "<u4")])).tolist()
        parts = [ids[a:b] for a, b in pairwise([*places, len(ids)])]
        self.inner.keep(words, parts)
        return parts


@lru_cache(maxsize=2)
def load_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids as one bit string, ``width`` bits each, lowest bit first."""
    if width == 16:
        return ids.astype("<u2").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    if width == 16:
        return np.frombuffer(data, "<u2", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little", count=count * width).reshape(count, width)
    return np.packbits(np.pad(bits, ((0, 0), (0, 32 - width))), axis=1, bitorder="little").view("<u4").ravel()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; ``file:/x`` and plain paths are local or mounted folders."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class TokenFileWriter:
    """Writes one file block by block, holding one block and the document index in memory."""

    def __init__(self, path: str, vocabulary: int):
        self.width = max(1, (vocabulary - 1).bit_length())
        system, place = _open(path)
        self.out = system.open_output_stream(place)
        self.doc_ids: list[int] = []
        self.starts, self.offsets = [0], [HEAD]
        self.open_ids: list[np.ndarray] = []
        self.open_count = 0
        self.out.write(MAGIC + np.array([self.width, BLOCK_IDS], "<i8").tobytes())

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.open_ids.append(ids)
        self.open_count += len(ids)
        if self.open_count >= BLOCK_IDS:
            held = np.concatenate(self.open_ids)
            full = len(held) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, full, BLOCK_IDS):
                self._block(held[i : i + BLOCK_IDS])
            self.open_ids, self.open_count = [held[full:]], len(held) - full

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.width)
        self.out.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> tuple[int, int]:
        """Finish the file; return its numbers of documents and ids."""
        if self.open_count:
            self._block(np.concatenate(self.open_ids))
        counts = len(self.offsets), len(self.doc_ids), self.starts[-1]
        self.out.write(np.array([*self.offsets, *self.doc_ids, *self.starts, *counts], "<i8").tobytes())
        self.out.close()
        return counts[1], counts[2]


class TokenFile:
    """Reads a file: the whole index at once, ids by block."""

    def __init__(self, path: str):
        system, place = _open(path)
        self.file = system.open_input_file(place)
        head = self.file.read_at(HEAD, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.width, self.block_ids = np.frombuffer(head, "<i8", 2, 8).tolist()
        size = self.file.size()
        blocks, docs, self.n_ids = np.frombuffer(self.file.read_at(24, size - 24), "<i8").tolist()
        index = np.frombuffer(self.file.read_at(8 * (blocks + 2 * docs + 1), size - 24 - 8 * (blocks + 2 * docs + 1)), "<i8")
        self.offsets, self.doc_ids, self.starts = np.split(index, [blocks, blocks + docs])
        self.last = (-1, np.empty(0, "<u4"))

    def _block(self, i: int) -> np.ndarray:
        if self.last[0] != i:
            data = self.file.read_at(int(self.offsets[i + 1] - self.offsets[i]), int(self.offsets[i]))
            self.last = (i, unpack(data, self.width, min(self.block_ids, self.n_ids - i * self.block_ids)))
        return self.last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the blocks that hold them."""
        out = [np.empty(0, "<u4")]
        while start < stop:
            i, at = divmod(start, self.block_ids)
            out.append(self._block(i)[at : at + stop - start])
            start += len(out[-1])
        return np.concatenate(out)

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.starts[i]), int(self.starts[i + 1]))


def write_token_files(docs: DataFrame, path: str, folder: str) -> DataFrame:
    """Write all texts in ascending doc_id order; return ``(file, bucket, docs, ids)`` for each file.

    A task names its files anew each time it runs, so the listing, not the
    folder, says which files count after a lost executor.
    """
    starts = bucket_starts(docs, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        writer, bucket = None, None

        def finish() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(("file", "bucket", "docs", "ids"), (name, bucket, *writer.close())))])

        for batch in batches:
            for now, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                if now.as_py() != bucket:
                    if writer:
                        yield finish()
                    bucket = now.as_py()
                    name = f"{folder}/ids-{bucket:06d}-{uuid.uuid4().hex[:8]}.pack"
                    writer = TokenFileWriter(name, encoder.size)
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID))
                writer.add(doc_id.as_py() if doc_id.is_valid else -1, ids)
        if writer:
            yield finish()

    system, place = _open(folder)
    system.create_dir(place, recursive=True)
    dealt = docs.select(bucket_of("doc_id", starts).alias("bucket"), "doc_id", "text").repartition(max(1, len(starts)), "bucket")
    listing = f"{folder}/files"
    dealt.sortWithinPartitions("bucket", "doc_id", "text").mapInArrow(run, "file string, bucket bigint, docs bigint, ids bigint").write.parquet(listing)
    return docs.sparkSession.read.parquet(listing)


DIGEST_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def read_digests(files: DataFrame) -> DataFrame:
    """Read token files back: place, length and checksum of every document's ids."""
    listing = sorted((r["bucket"], r["file"], r["ids"]) for r in files.collect())
    before = np.cumsum([0, *(n for _, _, n in listing)])
    spark = files.sparkSession
    placed = spark.createDataFrame([(f, int(b)) for (_, f, _), b in zip(listing, before)], "file string, before bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held = TokenFile(name)
                sums = [zlib.crc32(held.document(i)) for i in range(len(held.doc_ids))]
                columns = (held.doc_ids, held.starts[:-1] + start, np.diff(held.starts), np.array(sums, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, len(listing))).mapInArrow(run, DIGEST_SCHEMA)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids and check what the files return."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    return read_digests(write_token_files(docs, vocabulary, new_work_dir(spark, "token-ids")))
