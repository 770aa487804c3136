"""Find licence notices by a positional index of their rarest words.

The words of all templates form a small vocabulary. A file can only hold a key phrase if it
has all its words, so those that the fewest documents hold decide: one table of postings gives
their places in the templates, and each of them in a file says where the template would begin.
Where these agree, the key phrase must stand word by word. Then the rest of the template is
compared by relative position.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_bytes import lower_ascii, slices, span_hashes, word_spans


class Template(NamedTuple):
    """A notice in lower-case words; its key phrase must stand in a file as it is."""

    label: str
    key: str
    notice: str


#: Phrases that name a licence by themselves.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]

#: The GNU licences: label, name and versions. Version 2 stands for 2.1 too.
GNU = [
    ("gpl", "gnu general public license", "123"),
    ("lgpl", "gnu lesser general public license", "23"),
    ("lgpl", "gnu library general public license", "2"),
    ("agpl", "gnu affero general public license", "3"),
]

#: How a GNU licence is named in its title, in other projects' files and in the standard header.
GNU_FORMS = [
    "{name} version {v}",
    "{name} v{v}",
    "{name} v {v}",
    "under the terms of version {v} of the {name}",
    "{name} as published by the free software foundation either version {v}",
    "{name} as published by the free software foundation version {v}",
]

#: Titles and headers of other licences, which must stand as they are.
TITLES = [
    ("mit", "mit license"),
    ("isc", "isc license"),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "bsd 2 clause license"),
    ("bsd", "bsd 3 clause license"),
    ("mpl-1", "mozilla public license version 1"),
    ("mpl-2", "mozilla public license version 2"),
    ("epl-1", "eclipse public license v1"),
    ("epl-1", "eclipse public license v 1"),
    ("epl-1", "eclipse public license version 1"),
    ("epl-2", "eclipse public license v2"),
    ("epl-2", "eclipse public license v 2"),
    ("epl-2", "eclipse public license version 2"),
    ("cddl", "common development and distribution license"),
    ("boost-1", "boost software license version 1"),
    ("artistic-2", "artistic license 2 0"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0 universal"),
    ("cc-by", "creative commons attribution 4 0 international"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
]

#: Longer notices, of which most words must stand in their places.
NOTICES = [
    Template("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl-3", "general public license version 3", "licensed under the gnu general public license version 3"),
    Template("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    *(Template(f"{label}-{v}", key, key) for label, name, versions in GNU for v in versions for key in (form.format(name=name, v=v) for form in GNU_FORMS)),
    *(Template(label, key, key) for label, key in TITLES),
]

#: Words of a key phrase that are looked up.
LOOKED_UP = 2

#: Share of a notice's words that must stand in their places.
LEAST_COVER = 0.75

#: Words are runs of digits, lower-case letters and anything that isn't ASCII.
IS_WORD_BYTE = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

HITS = "array<struct<label: string, start: long, cover: double, phrase: boolean>>"
HIT_TYPE = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("cover", pa.float64()), ("phrase", pa.bool_())]))


class Index:
    """Word hashes of a set of templates."""

    def __init__(self, templates: list[Template]):
        words = sorted({w for t in templates for w in f"{t.key} {t.notice}".split()})
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        hashes = span_hashes(data, *word_spans(IS_WORD_BYTE, data, np.array([0, len(data)])))
        order = np.argsort(hashes)
        self.hashes, self.words = hashes[order], [words[i] for i in order]
        self.number = {w: i for i, w in enumerate(self.words)}

    def read(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per slice of texts: its first row, where each row's words begin, and all words as
        numbers in the vocabulary, -1 for others."""
        for first, _, data, offsets in slices(texts):
            data = lower_ascii(data)
            starts, ends = word_spans(IS_WORD_BYTE, data, offsets)
            hashes = span_hashes(data, starts, ends)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            yield first, np.searchsorted(starts, offsets), np.where(self.hashes[at] == hashes, at, -1)


def document_counts(docs: DataFrame, templates: list[Template], text_col: str = "text") -> dict[str, int]:
    """In how many documents each template word stands; as long as the templates' vocabulary."""
    index = Index(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.words), np.int64)
        for batch in batches:
            for _, bounds, words in index.read(batch.column(0)):
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[words >= 0]
                pairs = np.unique(row * len(counts) + words[words >= 0])
                counts += np.bincount(pairs % len(counts), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(index.words), pa.array(counts)], ["word", "docs"])

    found = docs.select(text_col).mapInArrow(run, "word string, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {r.word: r.docs for r in found.collect()}


class Postings:
    """For the rarest words of every key phrase, the templates and places they stand at."""

    def __init__(self, templates: list[Template], index: Index, counts: dict[str, int]):
        entries = []
        for t, template in enumerate(templates):
            key = template.key.split()
            rarest = sorted(range(len(key)), key=lambda i: (counts.get(key[i], 0), key[i], i))[:LOOKED_UP]
            entries += [(index.number[key[i]], t, i) for i in rarest]
        word, self.template, self.place = np.array(sorted(entries)).T
        self.count = np.bincount(word, minlength=len(index.words))
        self.first = np.cumsum(self.count) - self.count
        self.needed = np.bincount(self.template, minlength=len(templates))

    def starts(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """By template, where its key phrase would begin according to all words looked up."""
        at = np.flatnonzero(words >= 0)
        count = self.count[words[at]]
        entry = np.repeat(self.first[words[at]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        start, template = np.repeat(at, count) - self.place[entry], self.template[entry]
        both, votes = np.unique(template[start >= 0] * len(words) + start[start >= 0], return_counts=True)
        both = both[votes == self.needed[both // max(len(words), 1)]]
        cuts = np.searchsorted(both, np.arange(len(self.needed) + 1) * len(words))
        return {t: both[a:b] - t * len(words) for t, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b}


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words`` and ``hits`` of every row: each place of a licence notice with its
    label, first word (from 0), the share of the notice found there, and whether it is a
    phrase that names the licence by itself.

    Null texts are empty. Rows are returned as often as they stand there; other columns are
    ignored. Phrases are found at all their places.
    """
    templates = PHRASES + NOTICES
    index = Index(templates)
    postings = Postings(templates, index, document_counts(docs, templates, text_col))

    def places(template: Template, start: np.ndarray, row: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        key, notice = ([index.number[w] for w in part.split()] for part in (template.key, template.notice))
        start = start[start + len(key) <= len(words)]
        for i, word in enumerate(key):
            start = start[words[start + i] == word]
        start = start[row[start] == row[start + len(key) - 1]]
        ahead = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
        at = start[:, None] - ahead + np.arange(len(notice))
        there = (at >= 0) & (at < len(words))
        at = np.where(there, at, 0)
        cover = (there & (words[at] == notice) & (row[at] == row[start][:, None])).mean(axis=1)
        yield from ((int(row[s]), int(s), float(c)) for s, c in zip(start, cover) if c >= LEAST_COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            sizes = np.zeros(batch.num_rows, np.int64)
            for first, bounds, words in index.read(batch.column("text")):
                sizes[first : first + len(bounds) - 1] = np.diff(bounds)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for t, starts in postings.starts(words).items():
                    template = templates[t]
                    for r, start, cover in places(template, starts, row, words):
                        hits[first + r].append({"label": template.label, "start": start - int(bounds[r]), "cover": cover, "phrase": template in PHRASES})
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(hits, HIT_TYPE)], ["id", "n_words", "hits"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_words long, hits {HITS}").withColumnRenamed("id", id_col)
