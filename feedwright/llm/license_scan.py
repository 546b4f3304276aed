"""License notices in texts: exact phrases, and an exact set-similarity join with templates.

A run of words matches a template when it has at least :data:`CONTAINED` of the
template's distinct words.  A run has up to :data:`REACH` times as many words as the
template, over any number of lines, so a wrapped sentence is found, and words that
are scattered over a paragraph are not.  The join finds every such run.
Template words are ordered by how many lines have them, rarest first.  A
matching run must have one of the first few (the prefix), so only the
surroundings of those words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.words import NON_ALPHANUMERIC, hash_word, hash_words, slices, text_buffer

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences by which licenses announce themselves, with their labels.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the"
            " GNU General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
CONTAINED = 0.9
#: Room for comment marks and inserted words in a sentence.
REACH = 2
#: Template words that are compared at a time, which bounds the memory for a long text.
PLACES = 1 << 16


def _template_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.unique(hash_words(data, np.array([0, len(data)]), NON_ALPHANUMERIC)[0])


def _word_count(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return len(hash_words(data, np.array([0, len(data)]), NON_ALPHANUMERIC)[0])


def _places(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where any of the ``wanted`` hashes (sorted) stands, and which one it is."""
    low_bits = np.zeros(1 << 16, bool)
    low_bits[wanted & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(low_bits[words & np.uint64(0xFFFF)])
    which = np.minimum(np.searchsorted(wanted, words[at]), len(wanted) - 1)
    real = wanted[which] == words[at]
    return at[real], which[real]


def _lines(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, and each word's line number."""
    data, offsets = text_buffer(part)
    words, first, starts = hash_words(data, offsets, NON_ALPHANUMERIC, with_starts=True)
    lines = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    return words, first, lines + np.repeat(np.arange(len(first) - 1), np.diff(first))


def word_frequencies(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many lines of all texts each of the ``wanted`` words occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                words, _, line = _lines(part)
                at, which = _places(words, wanted)
                pairs = np.unique(line[at] * len(wanted) + which)
                total += np.bincount(pairs % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["word", "n"])
    counts = np.zeros(len(wanted), np.int64)
    for row in texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


class TemplateJoin:
    """Finds all runs of words over the containment threshold of a template."""

    def __init__(self, templates: list[tuple[str, str]], vocabulary: np.ndarray, counts: np.ndarray, contained: float):
        self.labels = [label for label, _ in templates]
        self.words = [_template_words(text) for _, text in templates]
        self.needed = [max(1, int(np.ceil(contained * len(w) - 1e-9))) for w in self.words]
        self.reach = [REACH * _word_count(text) for _, text in templates]
        self.vocabulary = vocabulary
        self.members = [np.searchsorted(vocabulary, w) for w in self.words]
        self.prefixes = [m[np.argsort(counts[m], kind="stable")][:len(m) - needed + 1]
                         for m, needed in zip(self.members, self.needed)]
        self.rare = np.unique(vocabulary[np.concatenate([np.zeros(0, np.int64), *self.prefixes])])

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """First word, template and containment of every match; those of one template do not overlap."""
        if not len(_places(words, self.rare)[0]):
            return
        places, which = _places(words, self.vocabulary)
        for number, members in enumerate(self.members):
            rare = places[np.isin(which, self.prefixes[number])]
            if not len(rare):
                continue
            mine = np.isin(which, members)
            at, word = places[mine], np.searchsorted(members, which[mine])
            before = rare[np.maximum(np.searchsorted(rare, at, "right") - 1, 0)]
            after = rare[np.minimum(np.searchsorted(rare, at), len(rare) - 1)]
            near = self._together(number, before, at) | self._together(number, at, after)
            yield from self._runs(number, at[near], word[near], first)

    def _together(self, number: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether one run can hold both words; never when ``low`` is the later one."""
        return (low <= high) & (high - low < self.reach[number])

    def _runs(self, number: int, at: np.ndarray, word: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        size, needed = len(self.members[number]), self.needed[number]
        found: list[list[np.ndarray]] = [[] for _ in range(needed, size + 1)]
        seen = np.full(size, -1)
        for low in range(0, len(at), PLACES):
            ends = at[low:low + PLACES]
            # Where each template word was last seen, up to every end.
            last = np.full((len(ends), size), -1)
            last[np.arange(len(ends)), word[low:low + PLACES]] = ends
            last[0] = np.maximum(last[0], seen)
            last = np.maximum.accumulate(last, axis=0)
            seen = last[-1].copy()
            last.sort(axis=1)
            text_start = first[np.searchsorted(first, ends, "right") - 1]
            for shared, runs in enumerate(found, needed):
                # The shortest run up to each end that has so many distinct words.
                starts = last[:, size - shared]
                fits = (starts >= text_start) & self._together(number, np.maximum(starts, 0), ends)
                runs.append(np.stack([starts[fits], ends[fits]], axis=1))
        taken: list[tuple[int, int]] = []
        for shared in range(size, needed - 1, -1):
            free, place, reached = [], 0, -1
            for start, end in (run for runs in found[shared - needed] for run in runs.tolist()):
                while place < len(taken) and taken[place][1] < start:
                    place += 1
                if start > reached and (place == len(taken) or taken[place][0] > end):
                    free.append((start, end))
                    reached = end
                    yield start, number, shared / size
            taken = sorted(taken + free)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, contained: float = CONTAINED,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The license notices of every row's whole text.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, or
    null), ``base_labels``, ``labels`` (with those of matching templates),
    ``score`` (1 for a phrase, else the best containment found, else 0) and
    ``blocks`` (start word, label and containment of each matching run of words).
    Labels are sorted and joined by commas.  A null text has no words.
    """
    templates = TEMPLATES if templates is None else templates
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = np.unique(np.concatenate([_template_words(text) for _, text in templates]))
    join = TemplateJoin(templates, vocabulary, word_frequencies(texts, vocabulary), contained)
    phrases = [([hash_word(w) for w in phrase.split()], label) for phrase, label in PHRASES.items()]

    def scan(part: pa.Array) -> list[dict]:
        words, first, _ = _lines(part)
        rows = [{"n_words": int(n), "at": [], "base": set(), "labels": set(), "score": 0.0, "blocks": []}
                for n in np.diff(first)]
        for wanted, label in phrases:
            found = np.flatnonzero(words == wanted[-1]) - len(wanted) + 1
            for start in found[found >= 0].tolist():
                row = int(np.searchsorted(first, start, "right")) - 1
                if start + len(wanted) <= first[row + 1] and words[start:start + len(wanted)].tolist() == wanted:
                    rows[row]["at"].append(start - int(first[row]))
                    rows[row]["base"].add(label)
                    rows[row]["score"] = 1.0
        for start, number, share in join.matches(words, first):
            row = int(np.searchsorted(first, start, "right")) - 1
            rows[row]["labels"].add(join.labels[number])
            rows[row]["score"] = max(rows[row]["score"], share)
            rows[row]["blocks"].append({"start_word": start - int(first[row]), "label": join.labels[number],
                                        "containment": share})
        return rows
    blocks = pa.list_(pa.struct([("start_word", pa.int64()), ("label", pa.string()), ("containment", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, part in slices(batch.column("text")):
                rows = scan(part)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, len(part)),
                    pa.array([r["n_words"] for r in rows], pa.int64()),
                    pa.array([len(r["at"]) for r in rows], pa.int64()),
                    pa.array([min(r["at"], default=None) for r in rows], pa.int64()),
                    pa.array([max(r["at"], default=None) for r in rows], pa.int64()),
                    pa.array([",".join(sorted(r["base"])) for r in rows], pa.string()),
                    pa.array([",".join(sorted(r["base"] | r["labels"])) for r in rows], pa.string()),
                    pa.array([r["score"] for r in rows], pa.float64()),
                    pa.array([r["blocks"] for r in rows], blocks)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])
    return texts.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long,"
                                 " base_labels string, labels string, score double,"
                                 " blocks array<struct<start_word: long, label: string, containment: double>>")
