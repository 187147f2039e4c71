"""Licence scan: a suffix automaton of licence wording, streamed over every text."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame

from arealkit.llm.text import map_texts, plain_words

# Phrases reported wherever their words stand consecutively.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Licence notices, found also when a few of their words differ.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        "released under the bsd license",
    ],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "gnu-gpl": [
        "licensed under the gnu general public license version 3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published "
        "by the free software foundation",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
    ],
    "mpl-2.0": ["subject to the terms of the mozilla public license v 2 0"],
}

SCHEMA = ("n_words long, phrases array<struct<label: string, first_word: long>>, "
          "spans array<struct<label: string, first_word: long, last_word: long, coverage: double>>")


class Automaton:
    """All runs of words of several templates, each state with all places where its run ends."""

    def __init__(self, templates: list[list[bytes]]):
        self.ids = {w: i for i, w in enumerate(sorted({w for t in templates for w in t}), 1)}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for number, words in enumerate(templates):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, self.ids[word])
                self.ends[state].setdefault(number, set()).add(end)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            for number, ends in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, set()).update(ends)

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.step) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run of ``last`` followed by ``word``, made if there is none."""
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        made = None if known is not None else self._new(self.length[last] + 1, {}, 0)
        at = last
        while made is not None and at >= 0 and word not in self.step[at]:
            self.step[at][word] = made
            at = self.link[at]
        if at < 0:
            return made
        target = self.step[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._new(self.length[at] + 1, dict(self.step[target]), self.link[target])
            while at >= 0 and self.step[at].get(word) == target:
                self.step[at][word] = copy
                at = self.link[at]
            self.link[target] = copy
            target = copy
        if made is None:
            return target
        self.link[made] = target
        return made

    def matches(self, words: list[int]):
        """For each word the state and length of the longest template run that ends there."""
        step, link, length = self.step, self.link, self.length
        state = long = 0
        for word in words:
            while state and word not in step[state]:
                state = link[state]
                long = length[state]
            if word in step[state]:
                state = step[state][word]
                long += 1
            yield state, long


class Scanner:
    """Finds phrases and licence notices in lists of words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]],
                 min_match: int, max_gap: int, min_coverage: float):
        named = [(k, v.encode().split()) for k, v in phrases.items()]
        self.n_phrases = len(named)
        named += [(k, t.encode().split()) for k, texts in templates.items() for t in texts]
        self.labels, self.words = [k for k, _ in named], [w for _, w in named]
        self.automaton = Automaton(self.words)
        self.shortest = min(min_match, *map(len, self.words))
        self.min_match, self.max_gap, self.min_coverage = min_match, max_gap, min_coverage
        # A phrase ends wherever the longest match is in a state whose runs end with the phrase.
        self.phrases_at = [[p for p in range(self.n_phrases) if ends.get(p) == len(self.words[p])]
                           for ends in map(self._suffixes, range(len(self.automaton.step)))]

    def _suffixes(self, state: int) -> dict[int, int]:
        found, auto = {}, self.automaton
        while state > 0:
            for p in range(self.n_phrases):
                if auto.length[state] == len(self.words[p]) in auto.ends[state].get(p, ()):
                    found[p] = len(self.words[p])
            state = auto.link[state]
        return found

    def scan(self, text: str) -> tuple:
        words = plain_words(text)
        ids = np.fromiter(map(self.automaton.ids.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(ids > 0, prepend=False, append=False)).reshape(-1, 2)
        phrases, matches = [], []
        for first, after in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            before = (0, 0)
            for at, (state, long) in enumerate(self.automaton.matches(ids[first:after].tolist()), first):
                for p in self.phrases_at[state]:
                    if long >= len(self.words[p]):
                        phrases.append((self.labels[p], at + 1 - len(self.words[p])))
                if long <= before[1]:
                    matches.append((at - before[1], at, before[0]))
                before = (state, long)
            matches.append((after - before[1], after, before[0]))
        phrases.sort(key=lambda x: (x[1], x[0]))
        return len(words), phrases, self._chains([m for m in matches if m[1] - m[0] >= self.min_match])

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple]:
        """Spans covered by matches that follow each other in the text and in one template."""
        open_chains: dict[int, list[int]] = {}
        spans = []

        def close(number: int) -> None:
            first, after, _, covered = open_chains.pop(number)
            share = covered / len(self.words[number])
            if share >= self.min_coverage:
                spans.append((self.labels[number], first, after - 1, min(share, 1.0)))

        for first, after, state in matches:
            for number, ends in self.automaton.ends[state].items():
                if number < self.n_phrases:
                    continue
                if chain := open_chains.get(number):
                    # Wording that the template repeats has several places in it: of those that are
                    # still to come, the match gets the one as far on as it is in the text.
                    expected = chain[2] + after - chain[1]
                    end = min((e for e in ends if e > chain[2]), key=lambda e: (abs(e - expected), e), default=0)
                    common = max(0, chain[1] - first, chain[2] - (end - (after - first)))  # words that both matches cover
                    if first - chain[1] <= self.max_gap and end and common < after - first:
                        chain[1:] = after, end, chain[3] + after - first - common
                        continue
                    close(number)
                open_chains[number] = [first, after, min(ends), after - first]
        for number in list(open_chains):
            close(number)
        return sorted(set(spans), key=lambda s: (s[1], s[0], s[2]))


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES,
                  min_match: int = 3, max_gap: int = 8, min_coverage: float = 0.75) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    Every text is streamed through one automaton that holds all runs of words of
    all templates; it gives, for each word, the longest template run ending
    there.  Runs of ``min_match`` words or more, at most ``max_gap`` words apart
    and in template order, form a span; a span that covers ``min_coverage`` of a
    template is reported.

    ``docs`` has doc_id and text; other columns are ignored.  One row comes back
    per row, repeated rows included: doc_id, n_words, ``phrases`` (each place of
    each phrase) and ``spans``.  Null and empty texts have no words, phrases or spans.
    """
    def make():
        scanner = Scanner(phrases, templates, min_match, max_gap, min_coverage)
        return lambda texts: map(scanner.scan, texts)

    return map_texts(docs.select("doc_id", "text"), SCHEMA, make)
