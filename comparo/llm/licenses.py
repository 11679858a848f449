"""Licence notices in documents, matched against marked-up templates.

A template is the licence's text with the markup of the SPDX licence list:
``<<beginOptional>>`` to ``<<endOptional>>`` encloses words that may be absent,
and ``<<var;words=0-12>>`` stands for that many words of any kind. Templates
are compiled into one automaton over words. A place in a text matches only if
every mandatory word is there, in order and unchanged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comparo.llm.text import arrow_rows, plain_words, utf8

#: Short phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_LATER = "<<beginOptional>> of the License<<endOptional>><<beginOptional>>, or (at your option) any later version<<endOptional>>"
_GPL = "under the <<beginOptional>>terms of the <<endOptional>>GNU General Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>><<beginOptional>>, either<<endOptional>>, version"

#: Notices that put a work under a licence, and their labels.
NOTICES = {
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0<<beginOptional>> (the License)<<endOptional>>": "apache-2",
    "<<beginOptional>>This work is <<endOptional>>licensed under <<beginOptional>>the <<endOptional>>CC BY-NC <<var;words=1-2>>": "cc-by-nc",
    f"licensed {_GPL} 3{_LATER}": "gpl-3",
    f"licensed {_GPL} 2{_LATER}": "gpl-2",
    f"redistribute it and/or modify it {_GPL} 3{_LATER}": "gpl-3",
    f"redistribute it and/or modify it {_GPL} 2{_LATER}": "gpl-2",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
}

#: Whole licences, from the first condition to the last disclaimer.
FULL_TEXTS = {
    files("comparo.llm").joinpath("license_texts", f"{label}.txt").read_text("utf-8"): label
    for label in ("mit", "apache-2", "gpl-3", "gpl-2", "bsd", "isc", "mpl-2")
}

TEMPLATES = NOTICES | FULL_TEXTS

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")


class Automaton:
    """All templates as one non-deterministic automaton over words."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        self.labels = list(templates.values())
        self.on: list[dict[bytes, int]] = []  # word -> next state
        self.any: list[int | None] = []  # next state for whatever word
        self.free: list[list[int]] = []  # states reached without a word
        self.accepts: dict[int, int] = {}
        self.anchors = []
        starts = [self._compile(i, markup) for i, markup in enumerate(self.names)]
        self.first: dict[bytes, set[int]] = defaultdict(set)
        for state in self._closure(starts):
            for word in self.on[state]:
                self.first[word].add(state)
        self.closures = [frozenset(self._closure([s])) for s in range(len(self.on))]

    def _state(self) -> int:
        self.on.append({})
        self.any.append(None)
        self.free.append([])
        return len(self.on) - 1

    def _compile(self, number: int, markup: str) -> int:
        start = state = self._state()
        optional, mandatory, at = [], [], 0
        for tag in [*_MARKUP.finditer(markup), None]:
            for word in plain_words(markup[at : tag.start() if tag else None].encode()):
                self.on[state][word] = after = self._state()
                state = after
                if not optional:
                    mandatory.append(word)
            if not tag:
                break
            at = tag.end()
            if tag[1] == "beginOptional":
                optional.append(state)
            elif tag[1] == "endOptional":
                # A state of its own, so that the next words can't join the optional ones.
                after = self._state()
                self.free[state].append(after)
                self.free[optional.pop()].append(after)
                state = after
            else:
                least, most = int(tag[2]), int(tag[3])
                skipped = []
                for i in range(most):
                    if i >= least:
                        skipped.append(state)
                    self.any[state] = after = self._state()
                    state = after
                after = self._state()
                for s in (*skipped, state):
                    self.free[s].append(after)
                state = after
        if optional or not mandatory:
            raise ValueError(f"template without mandatory words or with an open optional part: {markup}")
        self.accepts[state] = number
        self.anchors.append(max(mandatory, key=len))
        return start

    def _closure(self, states: list[int]) -> set[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(template, first word, number of words)`` of every place, at its
        longest."""
        for begin, word in enumerate(words):
            if word not in self.first:
                continue
            states, found, at = self.first[word], {}, begin
            while states and at < len(words):
                reached = set()
                for s in states:
                    for after in (self.on[s].get(words[at]), self.any[s]):
                        if after is not None:
                            reached |= self.closures[after]
                at += 1
                states = reached
                found.update((self.accepts[s], at - begin) for s in states if s in self.accepts)
            for template, length in sorted(found.items()):
                yield template, begin, length


MATCHES = "array<struct<template:string,label:string,first:long,words:long>>"


def license_matches(docs: DataFrame, templates: Mapping[str, str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, covered, matches)`` for every row.

    ``matches`` lists each template's places in order, with the number of its
    first word (from 0) and its length in words; ``covered`` counts the words
    that lie in any match. Null and empty texts have no words and no matches.
    """
    match = pa.struct([("template", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("words", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("covered", pa.int64()), ("matches", pa.list_(match))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates)
        anchors = set(automaton.anchors)
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), utf8(b.column("text"))):
                words = plain_words(text)
                found, covered = [], set()
                # Every template has a mandatory word; without any of them there is nothing to find.
                if not anchors.isdisjoint(words):
                    for i, first, length in automaton.matches(words):
                        found.append({"template": automaton.names[i], "label": automaton.labels[i], "first": first, "words": length})
                        covered.update(range(first, first + length))
                rows.append((doc_id, len(words), len(covered), found))
            yield arrow_rows(schema, zip(*rows) if rows else [[]] * 4)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, covered long, matches {MATCHES}")
