"""Find licence notices in texts with a generalised suffix automaton.

The automaton accepts every run of words that stands in one of the licence
templates.  A text streams through it once; at each word it gives the longest
run ending there that some template contains.  Long runs are chained, in
template order, into spans, and the share of a template that a chain covers
tells how much of the notice is there, whatever was changed between the runs.
Short names of licences ("apache license") are runs too, so the same pass
finds each place where one stands.

Words are runs of digits, a-z and non-ASCII characters; A-Z count as a-z.
There is no shuffle, and a task holds one batch of texts and the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short names whose every mention counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as projects put them into their files.
TEMPLATES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied.",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]

# Everything in ASCII but digits and letters separates words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def license_words(text: bytes | str | None) -> list[bytes]:
    """The words of a text, A-Z lowered."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


class TemplateAutomaton:
    """The generalised suffix automaton of all templates and phrases."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> first place where the state's runs end
        self.labels = [label for label, _ in templates]
        self.sizes = []
        for t, (_, text) in enumerate(templates):
            words = license_words(text)
            self.sizes.append(len(words))
            self._add(words, t)
        for phrase in phrases:
            self._add(license_words(phrase), None)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for t, end in self.ends[state].items():
                above[t] = min(end, above.get(t, end))
        own: dict[int, list[tuple[int, str]]] = {}
        for phrase, label in phrases.items():
            words, state = license_words(phrase), 0
            for w in words:
                state = self.next[state][w]
            own.setdefault(state, []).append((len(words), label))
        self.named: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.named[state] = (*own.get(state, ()), *self.named[self.link[state]])

    def _state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the run that ``word`` makes of the run of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes], template: int | None) -> None:
        last = 0
        for i, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            if template is not None:
                self.ends[last].setdefault(template, i + 1)

    def scan(self, words: list[bytes]):
        """Yield ``(end, length, state)`` for the longest known run at each known word."""
        known, state, length = self.next[0], 0, 0
        for i, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state][word]
            length += 1
            yield i + 1, length, state


def find_licenses(auto: TemplateAutomaton, words: list[bytes], min_run: int, max_gap: int, min_cover: float):
    """``(places, spans)``: phrase mentions as (start, label), template spans as
    (label, start, end, share of the template covered)."""
    places, runs, before = [], [], None
    for end, length, state in auto.scan(words):
        places += [(end - n, label) for n, label in auto.named[state] if n <= length]
        if before and before[1] >= min_run and (end, length) != (before[0] + 1, before[1] + 1):
            runs.append(before)
        before = end, length, state
    if before and before[1] >= min_run:
        runs.append(before)
    chains: dict[int, list[list[int]]] = {}
    for end, length, state in runs:
        for t, stop in auto.ends[state].items():
            chain = chains.setdefault(t, [])
            if chain and stop > chain[-1][2] and end - length - chain[-1][1] <= max_gap:
                fresh = min(length, stop - chain[-1][2])
                chain[-1][1:] = [end, stop, chain[-1][3] + fresh]
            else:
                chain.append([end - length, end, stop, length])
    spans = [
        (auto.labels[t], start, end, covered / auto.sizes[t])
        for t, chain in chains.items()
        for start, end, _, covered in chain
        if covered >= min_cover * auto.sizes[t]
    ]
    return places, spans


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    min_run: int = 4,
    max_gap: int = 12,
    min_cover: float = 0.6,
) -> DataFrame:
    """One row per document: its licence mentions and the notices it contains.

    Columns: the id, ``n_words``, ``places`` (each mention of a phrase: start
    word and label) and ``spans`` (each notice of which at least ``min_cover``
    is there: label, start, end, cover).  Runs of ``min_run`` words or more
    are chained over at most ``max_gap`` other words.  Null and empty texts
    have no words, mentions or notices; repeated rows each give their own row.
    """
    auto = TemplateAutomaton(templates, phrases)
    place = pa.struct([("start", pa.int64()), ("label", pa.string())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, spans = [], [], []
            for text in batch.column(1):
                words = license_words(text.as_py())
                named, noticed = find_licenses(auto, words, min_run, max_gap, min_cover)
                counts.append(len(words))
                places.append([dict(zip(("start", "label"), p)) for p in named])
                spans.append([dict(zip(("label", "start", "end", "cover"), s)) for s in noticed])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))],
                names=["id", "n_words", "places", "spans"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, n_words bigint, places array<struct<start: bigint, label: string>>, "
        "spans array<struct<label: string, start: bigint, end: bigint, cover: double>>"
    )
    found = docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(scan, schema)
    return found.withColumnRenamed("id", id_col)
