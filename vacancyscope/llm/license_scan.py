"""Licence notices in texts, found with a suffix automaton of licence wordings.

All wordings are words of one generalised suffix automaton. Reading a text word
by word through it gives, at every place, the longest run of words up to there
that occurs in some wording. Short phrases are found whole; of longer notices,
long runs are chained in the order of the notice, so a notice with words
changed, added or left out is still covered for the most part.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence when their words stand together.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Opening or central wording of common public licences.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "cc-by-notice": """This work is licensed under a Creative Commons Attribution 4.0 International License""",
}

_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str) -> list[str]:
    """Runs of digits, letters and any characters beyond ASCII, with A-Z in lower case."""
    return _WORD.findall(text.lower() if text.isascii() else text.translate(_LOWER))


class Automaton:
    """The generalised suffix automaton of several sequences of words.

    Each state stands for runs of words with the same ends; ``length`` is the
    longest of them, ``link`` the state of the longest shorter run with more
    ends, ``ends`` one end of the run in each sequence that holds it.
    """

    def __init__(self, sequences: dict[str, list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[str, int]] = [{}]
        for name, words in sequences.items():
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].setdefault(name, place)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for name, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(name, place)
        self.words = {word for edges in self.next for word in edges}

    def _state(self, edges: dict[str, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _suffix(self, state: int, word: str) -> int:
        """The state of exactly one word more than ``state``'s longest run; split off if need be."""
        longer = self.next[state][word]
        if self.length[longer] == self.length[state] + 1:
            return longer
        split = self._state(dict(self.next[longer]), self.link[longer], self.length[state] + 1)
        self.link[longer] = split
        while state >= 0 and self.next[state].get(word) == longer:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, state: int, word: str) -> int:
        if word in self.next[state]:
            return self._suffix(state, word)
        new = self._state({}, 0, self.length[state] + 1)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._suffix(state, word)
        return new

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of the longest known run that ends at each place, where there is one."""
        known = np.flatnonzero(np.fromiter(map(self.words.__contains__, words), bool, len(words)))
        state = length = 0
        before = -2
        for place in known.tolist():
            if place != before + 1:
                state = length = 0
            before, word = place, words[place]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length > 1:
                yield place, state, length


class Scanner:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], least_run: int, most_gap: int):
        sequences = {("phrase", k): words_of(v) for k, v in phrases.items()}
        sequences |= {("notice", k): words_of(v) for k, v in notices.items()}
        self.sizes = {k: len(v) for k, v in sequences.items()}
        self.automaton = Automaton(sequences)
        self.least_run, self.most_gap = least_run, most_gap
        # A phrase ends wherever the run read so far has it as its end: in its own
        # state and in all states linked to it.
        whole = defaultdict(list)
        for key, words in sequences.items():
            if key[0] == "phrase":
                state = 0
                for word in words:
                    state = self.automaton.next[state][word]
                whole[state].append((key[1], len(words)))
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            self.phrases[state] = whole[state] + self.phrases[self.automaton.link[state]]

    def scan(self, text: str) -> tuple[int, list[dict], list[dict]]:
        words = words_of(text)
        places, runs = [], {}
        for place, state, length in self.automaton.matches(words):
            places += [{"label": label, "start": place - size + 1} for label, size in self.phrases[state] if size <= length]
            if length >= self.least_run:
                for key, end in self.automaton.ends[state].items():
                    if key[0] == "notice":
                        runs[key[1], place - length + 1, end - length + 1] = length
        return len(words), places, self._chained(runs)

    def _chained(self, runs: dict[tuple[str, int, int], int]) -> list[dict]:
        """Runs of one notice that follow each other in text and notice, as spans with the share they cover."""
        spans: list[dict] = []
        last: dict[str, tuple[dict, int]] = {}
        for (label, start, inside), length in sorted(runs.items(), key=lambda run: (run[0][1], run[0][0], run[0][2])):
            share = length / self.sizes["notice", label]
            span, end_inside = last.get(label, (None, 0))
            if span and inside >= end_inside and 0 <= start - span["end"] <= self.most_gap:
                span["end"], span["covered"] = start + length, span["covered"] + share
            else:
                span = {"label": label, "start": start, "end": start + length, "covered": share}
                spans.append(span)
            last[label] = span, inside + length
        return spans


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  least_run: int = 4, most_gap: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each row's text names or quotes a licence.

    Returns ``id_col``, ``n_words``, ``places`` (label and first word of every
    phrase that stands in the text) and ``spans`` (label, first word, word after
    the last, and covered share of each notice, chained from runs of
    ``least_run`` words or more with at most ``most_gap`` other words between).
    Null counts as the empty text, which has no words and no finds. Repeated
    rows are scanned alike; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices, least_run, most_gap)
        for batch in batches:
            found = [scanner.scan(text.as_py() or "") for text in batch.column(1)]
            columns = list(zip(*found)) or repeat((), 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(place), pa.list_(span))))],
                [id_col, "n_words", "places", "spans"])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, places array<struct<label:string,start:long>>, "
              "spans array<struct<label:string,start:long,end:long,covered:double>>")
