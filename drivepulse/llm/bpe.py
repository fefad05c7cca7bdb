"""Byte-pair encoding without replaying merges, and decoding by an offset table.

A word is cut from the left into the longest token found by an Aho-Corasick
automaton.  A token may follow another only if byte-pair merging would leave
both as they are; that is looked up in a table of token pairs, filled as pairs
are met.  Where no token fits, the last one gives way to its next shorter
form.  Any prefix has one exact cut, so every token is tried at most once at
each position and the work is linear in the text.

Null texts count as empty and have no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from drivepulse.llm.piece_cache import PieceCache
from drivepulse.sources.tables import read_table

WORD_END = "</w>"
#: The last symbol of a word is a symbol of its own, this far above the plain one.
_FINAL = 0x1000
#: Control characters that Python takes as white space and the vocabulary's pattern does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
#: How the vocabulary's pattern cuts lower-case ASCII text without control characters.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def _symbols(token: str) -> str:
    if not token.endswith(WORD_END):
        return token
    body = token.removesuffix(WORD_END)
    return body[:-1] + chr(ord(body[-1]) + _FINAL)


#: Words, and pairs of tokens, that one Python worker keeps: up to 100 MB each, as it may serve other work next.
MOST_KEPT = 500_000


class WordBpe:
    """Encoder and decoder for one vocabulary file with word-end tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            merged = vocab[left + right]
            self.rank[vocab[left], vocab[right]] = rank
            self.parts.setdefault(merged, (rank, vocab[left], vocab[right]))
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token != WORD_END:
                self.matcher.add_word(_symbols(token), (i, len(_symbols(token))))
        self.matcher.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.text_table = OffsetTable([names.get(i, "") + " " for i in range(max(names) + 1)])
        self.number_table = OffsetTable([f"{i} " for i in range(max(names) + 1)])
        self.cache = PieceCache(self._encode_piece, MOST_KEPT)

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens ends in exactly these two.

        Undo the merges that made the tokens, latest first.  The pair breaks
        if the symbols at the border would have merged before the merge that
        was undone last.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        a, b, apart = left, right, True
        before = (len(self.rank), 0)
        while True:
            joined = self.rank.get((a, b))
            if joined is not None and (joined, 1) < before:
                apart = False
                break
            made_a, made_b = self.parts.get(a), self.parts.get(b)
            if made_a is None and made_b is None:
                break
            # Of equal merges the left one comes first, so the right one is undone first.
            if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                before, a = (made_a[0], 1), made_a[2]
            else:
                before, b = (made_b[0], 2), made_b[1]
        if len(self.pairs) > MOST_KEPT:
            self.pairs.clear()
        self.pairs[left, right] = apart
        return apart

    def encode_word(self, symbols: str) -> list[int]:
        options: list[list[tuple[int, int]]] = [[] for _ in symbols]
        for end, match in self.matcher.iter(symbols):
            options[end + 1 - match[1]].append(match)
        ids: list[int] = []
        lengths: list[int] = []
        at = 0
        while at < len(symbols):
            while options[at]:
                token, length = options[at].pop()
                if not ids or self._stays_apart(ids[-1], token):
                    ids.append(token)
                    lengths.append(length)
                    at += length
                    break
            else:
                ids.pop()
                at -= lengths.pop()
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        ids: list[int] = []
        if piece.isascii() and piece.isprintable():
            words = _ASCII_WORDS.findall(piece.lower())
        else:
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))]
        for word in words:
            ids += self.encode_word(word[:-1] + chr(ord(word[-1]) + _FINAL))
        return array("I", ids).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        if _NOT_SPACE.search(text):
            return self._encode_piece(text)
        return b"".join(map(self.cache.__getitem__, text.split()))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text; special tokens spelled out in it count as such."""
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [self._encode_plain(text[at : found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        return np.frombuffer(b"".join([*out, self._encode_plain(text[at:] if at else text)]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids: their token strings joined by one space."""
        return self.text_table.join(ids)[:-1]


class OffsetTable:
    """Strings laid end to end, with the offset of each."""

    def __init__(self, strings: list[str]):
        encoded = [s.encode() for s in strings]
        self.data = np.frombuffer(b"".join(encoded), np.uint8)
        self.lengths = np.array([len(s) for s in encoded])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray, at_once: int = 1 << 16) -> bytes:
        """The strings of the ids, one after the other."""
        out = []
        for i in range(0, len(ids), at_once):
            part = ids[i : i + at_once]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.offsets[part] - ends + lengths, lengths)
            out.append(self.data[places].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return WordBpe(path)


DIGEST_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def digest_encodings(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text, decode it again, and return a digest of ids and decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            counts, numbers, texts = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                numbers.append(hashlib.sha256(bpe.number_table.join(ids)[:-1]).hexdigest())
                texts.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, DIGEST_SCHEMA)


def word_vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of all documents through the word vocabulary."""
    return digest_encodings(read_table(spark, tables_dir, "documents"), word_vocabulary())
