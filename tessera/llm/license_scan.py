"""Find licence notices in documents, on one line or wrapped over several, and name their family.

A logistic regression over word n-grams is trained on notices, varied at random, against paragraphs of
the corpus. Two more classes hold what is no licence and what talks like one but matches no family, so
odd wordings come out as ``unknown`` rather than as the nearest family. Probabilities are calibrated on
held-out examples, and a family is only reported when the paragraph also holds most of one of its notices,
with the same qualifying words: "Lesser" or "NonCommercial" makes another licence of an otherwise equal notice.
A notice of three words or fewer must begin or end a sentence or line; within a sentence it is ordinary text.

Each line is read alone, and so are the words around each line break, as many to either side as the longest
notice has. A wrapped notice lies whole in such a stretch, however many lines it takes. Blank lines end it.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.text_arrays import TextSlice, Words, _runs, lines, mix, range_hashes, text_slices

#: Customary short notices by licence family.
NOTICES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License", "Use of this source code is governed by a BSD-style license"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 3",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved", "No part of this publication may be reproduced without permission"],
    "public-domain": ["This is free and unencumbered software released into the public domain",
                      "Dedicated to the public domain under CC0 1.0"],
}
#: Words that tell a licence from its relatives.
QUALIFIERS = ["affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike", "v 1", "version 1"]
CLASSES = [*NOTICES, "unknown", "none"]
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Grams(NamedTuple):
    """Runs of one to three words in a row: their hashes, or places in a vocabulary, and word ranges."""

    value: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, mask: np.ndarray) -> Grams:
        return Grams(*(x[mask] for x in self))


def _grams(text: TextSlice) -> tuple[Grams, np.ndarray]:
    """The n-grams of a slice, and where in the bytes each word starts."""
    found = _runs(_LETTER[text.data], text.offsets)
    one = range_hashes(text, found.start, found.end, fold_case=True)
    two = mix(one[:-1] * np.uint64(3) + one[1:])
    three = mix(two[:-1] * np.uint64(5) + one[2:])
    first = np.concatenate([np.arange(len(x)) for x in (one, two, three)])
    return Grams(np.concatenate([one, two, three]), first, first + np.repeat([1, 2, 3], [len(one), len(two), len(three)])), found.start


def _hits(text: TextSlice, vocabulary: np.ndarray) -> tuple[Grams, np.ndarray]:
    """The n-grams that are in the vocabulary, as places in it, and where each word starts."""
    grams, start = _grams(text)
    at = np.minimum(np.searchsorted(vocabulary, grams.value), len(vocabulary) - 1)
    return grams._replace(value=at).where(vocabulary[at] == grams.value), start


def _inside(hits: Grams, begin: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (span, n-gram) of the n-grams that lie whole in a span of words; neither border may go back."""
    low = np.searchsorted(end, hits.last)
    count = np.maximum(np.searchsorted(begin, hits.first, side="right") - low, 0)
    span = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    pairs = np.unique(span * width + np.repeat(hits.value, count))
    return pairs // width, pairs % width


def _line_words(line: Words, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(start, line.start), np.searchsorted(start, line.end)


def _around_breaks(line: Words, begin: np.ndarray, end: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line break inside a paragraph, the span of up to ``reach`` words to either side of it."""
    doc = np.searchsorted(line.offsets, np.arange(len(begin)), side="right")
    full = end > begin
    joined = np.zeros(len(begin), bool)
    joined[1:] = (line.start[1:] == line.end[:-1] + 1) & (doc[1:] == doc[:-1]) & full[1:] & full[:-1]
    opens = np.flatnonzero(~joined)
    paragraph = np.cumsum(~joined)[joined] - 1
    closes = np.append(opens[1:], len(begin)) - 1
    return (np.maximum(begin[opens][paragraph], begin[joined] - reach),
            np.minimum(end[closes][paragraph], begin[joined] + reach))


def _slice_of(texts: list[str]) -> TextSlice:
    return next(text_slices(pa.array(["\n".join(t.replace("\n", " ") or " " for t in texts)]), 1 << 40))


class Template(NamedTuple):
    """A customary notice: its family, the places of its n-grams and qualifiers in the vocabulary, its length in words."""

    label: int
    grams: np.ndarray
    qualifiers: np.ndarray
    words: int


class LicenseModel(NamedTuple):
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: list[Template]
    qualifiers: np.ndarray

    def probabilities(self, line: np.ndarray, gram: np.ndarray, count: int) -> np.ndarray:
        score = np.tile(self.bias, (count, 1))
        np.add.at(score, line, self.weights[gram])
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def train(background: list[str], copies: int = 60, steps: int = 300, seed: int = 1) -> LicenseModel:
    """Fit the classifier; ``background`` holds paragraphs of the corpus."""
    rng = np.random.default_rng(seed)
    plain = [b for b in background if "licen" not in b.lower() and "rights reserved" not in b.lower()] or ["text"]
    filler = np.array(" ".join(plain).split() or ["text"], object)
    some = lambda most: list(rng.choice(filler, rng.integers(0, most + 1)))
    every = np.array([w for notices in NOTICES.values() for n in notices for w in n.split()], object)
    examples = [(t, len(CLASSES) - 1) for t in plain]
    for label, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for _ in range(copies):
                words = [w for w in notice.split() if rng.random() > 0.08 or any(q in QUALIFIERS for q in w.lower().split("-"))]
                examples.append((" ".join([*some(12), *words, *some(12)]), label))
    for _ in range(copies * 5):
        examples.append((" ".join([*some(6), "license", *rng.choice(every, rng.integers(3, 12)), *some(6)]), len(CLASSES) - 2))
    grams = lambda t: np.unique(_grams(_slice_of([t]))[0].value)
    notices = [(label, grams(n), len(_grams(_slice_of([n]))[1])) for label, group in enumerate(NOTICES.values()) for n in group]
    qualifiers = np.unique([_grams(_slice_of([q]))[0].value[-1] for q in QUALIFIERS])
    vocabulary = np.unique(np.concatenate([qualifiers, *(g for _, g, _ in notices)]))
    text, count = _slice_of([t for t, _ in examples]), len(examples)
    hits, start = _hits(text, vocabulary)
    line, gram = _inside(hits, *_line_words(lines(text), start), len(vocabulary))
    x = np.zeros((count, len(vocabulary)))
    x[line, gram] = 1
    y = np.eye(len(CLASSES))[[label for _, label in examples]]
    held = np.arange(count) % 5 == 0
    weights, bias = np.zeros((len(vocabulary), len(CLASSES))), np.zeros(len(CLASSES))

    def chances(rows: np.ndarray, scale: float = 1.0) -> np.ndarray:
        score = (x[rows] @ weights + bias) * scale
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    for _ in range(steps):
        error = chances(~held) - y[~held]
        weights -= 2.0 * (x[~held].T @ error / len(error) + 1e-5 * weights)
        bias -= 2.0 * error.mean(axis=0)
    loss = {s: -np.log((chances(held, s) * y[held]).sum(axis=1) + 1e-12).mean() for s in (0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    scale = min(loss, key=loss.get)
    place = lambda values: np.searchsorted(vocabulary, values)
    return LicenseModel(vocabulary, weights * scale, bias * scale,
                        [Template(label, place(g), place(np.intersect1d(g, qualifiers)), size) for label, g, size in notices],
                        place(qualifiers))


class Notice(NamedTuple):
    """A notice in the words ``begin`` to ``end`` of a slice."""

    begin: int
    end: int
    label: int
    probability: float
    share: float

    def meets(self, other: Notice) -> bool:
        return self.begin < other.end and other.begin < self.end


def _extent(hits: Grams, notice: np.ndarray, begin: int, end: int) -> tuple[int, int]:
    """The words from the first to the last three in a row that a span shares with a notice, else the span."""
    own = hits.where(slice(*np.searchsorted(hits.first, [begin, end])))
    own = own.where((own.last <= end) & np.isin(own.value, notice))
    return (int(own.first[0]), int(own.last[-1])) if len(own.first) else (begin, end)


def _mid_sentence(text: TextSlice, start: np.ndarray, begin: int, end: int) -> bool:
    """Whether only spaces stand between the words ``begin`` to ``end`` and the words on both sides."""
    def runs_on(word: int) -> bool:
        gap = text.data[start[word - 1]:start[word]] if 0 < word < len(start) else text.data[:0]
        gap = gap[~_LETTER[gap]]
        return len(gap) > 0 and bool((gap == 32).all())
    return runs_on(begin) and runs_on(end)


def _notices(text: TextSlice, model: LicenseModel, least: float, overlap: float) -> Iterator[tuple[int, Notice]]:
    """(line, notice) for each notice of a slice, with the line it begins on."""
    hits, start = _hits(text, model.vocabulary)
    threes = hits.where(hits.last - hits.first == 3)
    qualifiers = hits.where(np.isin(hits.value, model.qualifiers))
    line, unknown = lines(text), len(CLASSES) - 2

    def confirmed(template: Template, begin: int, end: int) -> bool:
        """Whether the words, and the three to either side, qualify the licence as the template does."""
        own = qualifiers.value[(qualifiers.first >= begin - 3) & (qualifiers.last <= end + 3)]
        return np.array_equal(np.unique(own), template.qualifiers)

    def ordinary(template: Template, begin: int, end: int) -> bool:
        return template.words <= 3 and _mid_sentence(text, start, begin, end)

    def likely(begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(begin, end, n-grams, chances) of the spans that read like a notice."""
        span, gram = _inside(hits, begin, end, len(model.vocabulary))
        hit, span = np.unique(span, return_inverse=True)
        chance = model.probabilities(span, gram, len(hit))
        edges = np.searchsorted(span, np.arange(len(hit) + 1))
        for i in np.flatnonzero(chance[:, -1] < 1 - least):
            yield int(begin[hit[i]]), int(end[hit[i]]), gram[edges[i]:edges[i + 1]], chance[i]

    begin, end = _line_words(line, start)
    line_of = lambda word: int(np.searchsorted(end, word, side="right"))

    def plain_without(i: int, low: int, high: int) -> bool:
        """Whether line ``i`` is no notice once the words ``low`` to ``high`` are left out."""
        rest = hits.where((hits.first >= begin[i]) & (hits.last <= end[i]) & ((hits.last <= low) | (hits.first >= high)))
        gram = np.unique(rest.value)
        return not len(gram) or model.probabilities(np.zeros(len(gram), int), gram, 1)[0, -1] >= 1 - least

    single: dict[int, Notice] = {}
    for first, last, own, chance in likely(begin, end):
        best = int(chance[:-1].argmax())
        near, nearest = max(((np.isin(t.grams, own).mean(), i) for i, t in enumerate(model.templates) if t.label == best), default=(0.0, 0))
        known, place, template = near >= overlap and chance[best] >= least, (first, last), model.templates[nearest]
        if known:
            place = _extent(threes, template.grams, first, last)
            if ordinary(template, *place):
                continue
            known = confirmed(template, *place)
        single[line_of(first)] = Notice(*place, best if known else unknown, float(chance[best]), float(near))
    wrapped = set()
    for first, last, own, _ in likely(*_around_breaks(line, begin, end, max(t.words for t in model.templates))):
        for template in model.templates:
            label, near = template.label, np.isin(template.grams, own).mean()
            if near < overlap:
                continue
            place = _extent(threes, template.grams, first, last)
            over = range(line_of(place[0]), line_of(place[1] - 1) + 1)
            if len(over) == 1:
                continue
            if ordinary(template, *place):
                for i in over:
                    if i in single and single[i].label == unknown and plain_without(i, *place):
                        del single[i]
                continue
            if not confirmed(template, *place):
                continue
            gram = np.unique(hits.value[(hits.first >= place[0]) & (hits.last <= place[1])])
            chance = model.probabilities(np.zeros(len(gram), int), gram, 1)[0, label]
            if chance >= least:
                wrapped.add(Notice(*place, label, float(chance), float(near)))
    taken: list[Notice] = []
    for notice in sorted(wrapped, key=lambda n: (-n.share, n.end - n.begin, n)):
        over = [i for i in range(line_of(notice.begin), line_of(notice.end - 1) + 1) if i in single and single[i].meets(notice)]
        if any(single[i].label != unknown and (single[i].label == notice.label or single[i].share >= notice.share) for i in over):
            continue
        if not any(notice.meets(other) for other in taken):
            taken.append(notice)
            for i in over:
                del single[i]
    yield from sorted([*single.items(), *((line_of(n.begin), n) for n in taken)])


def _scan(shared, least: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text in text_slices(batch.column("text")):
                offsets = lines(text).offsets
                for line, notice in _notices(text, model, least, overlap):
                    doc = int(np.searchsorted(offsets, line, side="right")) - 1
                    found[text.first + doc].append({
                        "paragraph": line - int(offsets[doc]), "family": CLASSES[notice.label],
                        "probability": notice.probability, "notice_share": notice.share})
            kind = pa.list_(pa.struct([("paragraph", pa.int64()), ("family", pa.string()),
                                       ("probability", pa.float64()), ("notice_share", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, kind)], ["key", "notices"])
    return run


def sample_paragraphs(text: str, most: int) -> list[str]:
    """Up to ``most`` distinct paragraphs from anywhere in a text, those with the smallest hash."""
    distinct = {p for p in text.split("\n") if p.strip()}
    return heapq.nsmallest(most, distinct, key=lambda p: (zlib.crc32(p.encode()), p))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", training_documents: int = 300,
                  training_paragraphs: int = 20, least_probability: float = 0.5, notice_share: float = 0.6) -> DataFrame:
    """(key, notices, families) for every row; both arrays are empty where no notice is found.

    Paragraphs are non-empty lines, numbered from 0; a notice wrapped over several is given once, with the
    first of them. The classifier learns what ordinary paragraphs
    look like from ``training_documents`` documents, those with the smallest hash of their key, and up to
    ``training_paragraphs`` of each, drawn by hash from the whole text; all documents are
    scanned whole. Null and empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    sample = rows.where("text is not null").orderBy(F.xxhash64("key"), "key").limit(training_documents).collect()
    background = [p for row in sample for p in sample_paragraphs(row["text"], training_paragraphs)]
    shared = spark.sparkContext.broadcast(train(background))
    kind = docs.select(docs[key]).schema[0].dataType.simpleString()
    found = rows.mapInArrow(_scan(shared, least_probability, notice_share),
                            f"key {kind}, notices array<struct<paragraph:bigint,family:string,probability:double,notice_share:double>>")
    return found.select(F.col("key").alias(key), "notices", F.array_sort(F.array_distinct("notices.family")).alias("families"))
