"""Licence notices in texts, found by a positional index of rare words.

The index posts every word of the notices and phrases below with its position, and corpus frequencies tell
how rare each word is.  Of a notice's words that a text holds, the rarest are looked up: each of their places
proposes where the notice would begin, and only beginnings on which several words agree go on.
There the other words are expected at their relative positions, and the notice's key phrases must stand in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import map_texts

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of common licence notices, with the phrases without which a text is another notice.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2.0", ["apache license version 2 0"]),
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ["permission is hereby granted", "without restriction"],
    ),
    ("mit-named", "released under the mit license", ["under the mit license"]),
    (
        "apache-2.0",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with"
        " the license you may obtain a copy of the license at",
        ["apache license version 2 0", "except in compliance with the license"],
    ),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["general public license version 3"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["general public license version 2"]),
    (
        "gpl-3.0",
        "is free software you can redistribute it and or modify it under the terms of the gnu general public license as"
        " published by the free software foundation either version 3 of the license or at your option any later version",
        ["gnu general public license as published", "version 3 of the license"],
    ),
    (
        "gpl-2.0",
        "is free software you can redistribute it and or modify it under the terms of the gnu general public license as"
        " published by the free software foundation either version 2 of the license or at your option any later version",
        ["gnu general public license as published", "version 2 of the license"],
    ),
    ("lgpl", "under the terms of the gnu lesser general public license", ["lesser general public license"]),
    ("agpl-3.0", "under the terms of the gnu affero general public license", ["affero general public license"]),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        ["redistribution and use", "are permitted provided"],
    ),
    (
        "bsd-3-clause",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission",
        ["endorse or promote products derived from this software"],
    ),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2.0", ["mozilla public license"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4.0", ["cc by nc 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4.0", ["cc by sa 4 0"]),
    ("cc-by-4.0", "licensed under cc by 4.0", ["cc by 4 0"]),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ["free and unencumbered software"],
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held"
        " liable for any damages arising from the use of this software",
        ["in no event will the authors be held liable"],
    ),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", ["permission to use copy modify"]),
]
RAREST = 6  # words of a notice to look up in a text
AGREEING = 2  # of them that must propose the same beginning
LEAST_COVER = 0.7

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters a-z (A-Z lower-cased), digits and characters beyond ASCII."""
    return (text or "").encode().translate(_TO_WORDS).split()


@dataclass
class Notice:
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    is_phrase: bool


def notices() -> list[Notice]:
    whole = [Notice(label, words_of(phrase), [words_of(phrase)], True) for phrase, label in PHRASES.items()]
    return whole + [Notice(label, words_of(text), [words_of(key) for key in keys], False) for label, text, keys in NOTICES]


def rarity(docs: DataFrame) -> dict[bytes, float]:
    """The inverse document frequency of every notice word, counted over all documents."""
    known = {word for notice in notices() for word in notice.words}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(known.intersection(words_of(text.as_py())))
                total[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    seen = {bytes(row.word): row.n for row in map_texts(docs.select("text"), counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {word: math.log(1 + seen.get(b"", 0) / (1 + seen.get(word, 0))) for word in known}


class NoticeIndex:
    """Positions of every word of each notice, its rarest words first."""

    def __init__(self, idf: dict[bytes, float]):
        self.idf, self.notices, self.postings = idf, notices(), []
        for notice in self.notices:
            positions: dict[bytes, list[int]] = defaultdict(list)
            for position, word in enumerate(notice.words):
                positions[word].append(position)
            self.postings.append({word: positions[word] for word in sorted(positions, key=lambda word: (-idf[word], word))})
        self.needed = [{word for key in notice.keys for word in key} for notice in self.notices]

    def _proposed(self, words: list[bytes]) -> set[tuple[int, int]]:
        """(notice, first word) wherever enough of the text's rarest words of a notice agree."""
        held = set(words)
        rare = {
            number: [word for word in self.postings[number] if word in held][:RAREST]
            for number, needed in enumerate(self.needed) if needed <= held
        }
        if not rare:
            return set()
        places: dict[bytes, list[int]] = {word: [] for chosen in rare.values() for word in chosen}
        for place, word in enumerate(words):
            if word in places:
                places[word].append(place)
        proposed = set()
        for number, chosen in rare.items():
            votes: Counter[int] = Counter()
            for word in chosen:
                votes.update({place - position for place in places[word] for position in self.postings[number][word]})
            proposed.update((number, start) for start, agreeing in votes.items() if agreeing >= AGREEING)
        return proposed

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """(label, first word, length, cover, whether a base phrase) of each notice, in order of place."""
        proposed = self._proposed(words)
        found = []
        for number, start in proposed:
            notice = self.notices[number]
            if notice.is_phrase:
                if start >= 0 and words[start : start + len(notice.words)] == notice.words:
                    found.append((notice.label, start, len(notice.words), 1.0, True))
                continue
            pairs = zip(notice.words, words[max(0, start) : start + len(notice.words)] if start >= 0 else [b""] * -start + words[: max(0, start + len(notice.words))], strict=False)
            cover = sum(self.idf[own] for own, word in pairs if own == word) / sum(map(self.idf.__getitem__, notice.words))
            near = words[max(0, start - 2) : max(0, start) + len(notice.words) + 2]
            if cover >= LEAST_COVER and all(_stands(key, near) for key in notice.keys):
                found.append((notice.label, max(0, start), len(notice.words), cover, False))
        return sorted(found, key=lambda match: match[1:] + match[:1])


def _stands(phrase: list[bytes], words: list[bytes]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def scan(docs: DataFrame, idf: dict[bytes, float] | None = None) -> DataFrame:
    """(doc_id, n_words, notices) of every row; ``notices`` holds label, start, length, cover and is_phrase.

    A null text has no words.  Overlapping and repeated notices are all listed.
    """
    idf = rarity(docs) if idf is None else idf
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("cover", pa.float64()), ("is_phrase", pa.bool_())]))
    names = [field.name for field in kind.value_type]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(idf)
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                matches.append([dict(zip(names, match, strict=True)) for match in index.find(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, kind)], ["doc_id", "n_words", "notices"])

    fields = "array<struct<label string, start long, length long, cover double, is_phrase boolean>>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), scanned, f"doc_id long, n_words long, notices {fields}")
