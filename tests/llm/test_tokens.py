"""Encoders against the tokenizers library, and exact round trips of token files."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from drivepulse.llm import bpe, token_files


def made_up_texts():
    """Random strings over letters, marks, separators and controls, and a few whole cases."""
    rng = random.Random(4)
    letters = "aábcdeeettthhh  i'snnrr.-!?0123\n\t　\x1c\x1f́ßİΣς中文éÉ😀‍"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["a<|endoftext|>b <|startoftext|>", "x\n <|endoftext|> y", " ", "", "don't WE'LL it's", "the" * 900, "a \n  b  c \n"]
    return texts


def test_word_encoder_equals_library():
    own = bpe.load(bpe.word_vocabulary())
    for text in made_up_texts():
        ids = own.encode(text)
        expected = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert own.decode(ids).decode() == own.tokenizer.decode(expected, skip_special_tokens=False)


def test_byte_encoder_equals_library():
    own = token_files.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in made_up_texts():
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("vocabulary", [2, 3, 1000, 50_257, 65_536, 65_537, 1 << 20])
def test_ids_survive_packing(vocabulary, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, vocabulary, n, dtype=np.uint32) for n in (0, 1, 99, 100, 101, 0, 1234, 7)]
    path = f"{scratch}/{vocabulary}.pack"
    writer = token_files.TokenFileWriter(path, vocabulary)
    for i, ids in enumerate(docs):
        writer.add(i, ids)
    assert writer.close() == (len(docs), sum(map(len, docs)))
    held = token_files.TokenFile(path)
    assert held.width == (vocabulary - 1).bit_length()
    for i in (6, 0, 7, 2, 3, 1, 5, 4):
        assert held.document(i).tolist() == docs[i].tolist()
    assert held.ids(150, 420).tolist() == np.concatenate(docs)[150:420].tolist()


def test_files_hold_all_documents_in_order(spark):
    texts = dict(enumerate([None, *made_up_texts()[:400], "long " * 40_000]))
    docs = spark.createDataFrame([(i, t, 5) for i, t in reversed(texts.items())], "doc_id bigint, text string, start int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, vocabulary, token_files.new_work_dir(spark, "ids"))
    got = sorted(token_files.read_digests(files).collect())
    library, start, expected = Tokenizer.from_file(vocabulary), 0, []
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    assert token_files.read_digests(token_files.write_token_files(docs.limit(0), vocabulary, token_files.new_work_dir(spark, "ids"))).count() == 0


def test_digests_of_word_ids(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "Hello, World", "x")], "doc_id bigint, text string, n_tokens string")
    rows = {r["doc_id"]: tuple(r)[1:] for r in bpe.digest_encodings(docs, bpe.word_vocabulary()).collect()}
    ids = Tokenizer.from_file(bpe.word_vocabulary()).encode("Hello, World", add_special_tokens=False).ids

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {1: (0, digest(""), digest("")), 2: (3, digest(" ".join(map(str, ids))), digest("hello</w> ,</w> world</w>"))}
    assert bpe.digest_encodings(docs.limit(0), bpe.word_vocabulary()).count() == 0
