"""Licences that documents state, by name or by the text of a notice.

Notices and short phrases are templates.  Their words are weighed by how many
documents of the corpus hold them.  The index holds the places of each template's
rarest words.  In a document only these words are looked up; each tells, for every
template that holds it, where the template would start.  Where two rare words of a
template agree on the start, that stretch of the document is checked: all mandatory
phrases must stand there word for word, and most of the template's words must be
there.  A phrase is mandatory as a whole, so all its places are found.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as lower
case.  A null or empty text has no words and no licence.  Whole texts are read.
Repeated rows and rows without a doc_id are scanned one by one.  An empty table gives
no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.sources.tables import read_table

#: Words of a template that are looked up, and how many of them must agree on where it starts.
RARE_WORDS = 6
AGREEING = 2
#: Share of a notice's words that a document must hold in one stretch.
LEAST_SHARE = 0.8

#: Phrases that name a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, notice, and the phrases without which the notice is another one.
NOTICES = [
    ("mit",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
     "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
     ["permission is hereby granted free of charge", "in the software without restriction"]),
    ("isc",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies",
     ["for any purpose with or without fee is hereby granted"]),
    ("bsd",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer",
     ["redistribution and use in source and binary forms", "with or without modification"]),
    ("apache-2",
     "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at",
     ["apache license version 2 0", "except in compliance with the license"]),
    ("gpl",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation",
     ["terms of the gnu general public license"]),
    ("lgpl",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
     "the Free Software Foundation",
     ["terms of the gnu lesser general public license"]),
    ("agpl",
     "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
     "the Free Software Foundation",
     ["terms of the gnu affero general public license"]),
    ("mpl-2",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at",
     ["terms of the mozilla public license v 2 0"]),
    ("unlicense",
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
     "use, compile, sell, or distribute this software",
     ["free and unencumbered software released into the public domain"]),
    ("cc-by",
     "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["licensed under a creative commons attribution 4 0 international license"]),
    ("cc-by-sa",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ["creative commons attribution sharealike"]),
    ("cc-by-nc",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["creative commons attribution noncommercial 4 0"]),
]

PLACES_DDL = "array<struct<label: string, is_phrase: boolean, word: bigint, share: double>>"


def _word_bytes() -> bytes:
    """Lower-cases A-Z and blanks what can't stand in a word."""
    return bytes(
        b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
    )


_WORD_BYTES = _word_bytes()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class Template:
    label: str
    words: list[bytes]
    #: Phrases that must stand in the document; for a licence named by a phrase, the phrase itself.
    mandatory: list[list[bytes]]
    is_phrase: bool


def templates(phrases: dict[str, str] = PHRASES, notices: Sequence[tuple[str, str, list[str]]] = NOTICES) -> list[Template]:
    named = [Template(label, words_of(p.encode()), [words_of(p.encode())], True) for p, label in phrases.items()]
    return named + [
        Template(label, words_of(text.encode()), [words_of(p.encode()) for p in mandatory], False)
        for label, text, mandatory in notices
    ]


def _stands_in(phrase: list[bytes], words: list[bytes]) -> bool:
    return b" " + b" ".join(phrase) + b" " in b" " + b" ".join(words) + b" "


class RareWordIndex:
    """Places of each template's rarest words, by the number of documents that hold a word."""

    def __init__(self, known: list[Template], documents_with: dict[bytes, int]):
        self.known = known
        self.needed = []
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, template in enumerate(known):
            rarest = sorted(set(template.words), key=lambda w: (documents_with.get(w, 0), w))[:RARE_WORDS]
            self.needed.append(len(rarest[:AGREEING]))
            for at, word in enumerate(template.words):
                if word in rarest:
                    self.places[word].append((i, at))

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, float]]:
        """``(label, is_phrase, first word, share of the template's words)`` for every licence stated."""
        if self.places.keys().isdisjoint(words):
            return []
        agreeing: dict[int, dict[int, set[bytes]]] = defaultdict(lambda: defaultdict(set))
        for at, word in enumerate(words):
            for i, place in self.places.get(word, ()):
                agreeing[i][at - place].add(word)
        found = []
        for i, starts in agreeing.items():
            template, after = self.known[i], -1
            for start in sorted(s for s, rare in starts.items() if len(rare) >= self.needed[i]):
                if template.is_phrase:
                    if start >= 0 and words[start : start + len(template.words)] == template.words:
                        found.append((template.label, True, start, 1.0))
                elif start >= after:
                    share = self._share(template, words, start)
                    if share >= LEAST_SHARE:
                        found.append((template.label, False, max(start, 0), share))
                        after = start + len(template.words)
        return sorted(found, key=lambda f: (f[2], f[0], not f[1]))

    @staticmethod
    def _share(template: Template, words: list[bytes], start: int) -> float:
        """Share of the notice's words in the stretch, some words more or less allowed; 0 if a mandatory phrase is missing."""
        room = len(template.words) // 4
        stretch = words[max(0, start - room) : start + len(template.words) + room]
        if not all(_stands_in(phrase, stretch) for phrase in template.mandatory):
            return 0.0
        return (Counter(template.words) & Counter(stretch)).total() / len(template.words)


def documents_with_words(docs: DataFrame, vocabulary: list[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each word of a small vocabulary."""
    numbers = {w: i for i, w in enumerate(vocabulary)}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(numbers), np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held = numbers.keys() & set(words_of(text.as_py() or b""))
                counts[[numbers[w] for w in held]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(len(counts)), pa.int32()), pa.array(counts)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(tally, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {vocabulary[r["word"]]: r["n"] for r in rows}


def find_licenses(docs: DataFrame, known: list[Template] | None = None) -> DataFrame:
    """``(doc_id, n_words, places)``: the licences that each document states, in order of their place."""
    known = known or templates()
    vocabulary = sorted({w for t in known for w in t.words})
    index = RareWordIndex(known, documents_with_words(docs, vocabulary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("is_phrase", pa.bool_()), ("word", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            lengths, places = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = words_of(text.as_py() or b"")
                lengths.append(len(words))
                places.append([dict(zip(("label", "is_phrase", "word", "share"), f)) for f in index.find(words)])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "places"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, n_words bigint, places {PLACES_DDL}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: named by a phrase (``base_labels``), or in any way (``labels``)."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    named = F.filter("places", lambda p: p["is_phrase"])
    starts = F.transform(named, lambda p: p["word"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
