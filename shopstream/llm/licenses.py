"""License notices found with templates that have optional and replaceable regions.

A template is plain wording with two kinds of markup: ``[[ ... ]]`` encloses words that may be missing, and ``{n}``
stands for up to n words of any kind. Each template becomes a token automaton. It accepts a place in a text only if all
mandatory words stand there, in order, with nothing else between them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import WORD, count_words, small_batches, utf8

#: Phrases that are counted wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_WARRANTY = """the software is provided as is without warranty of any kind express or implied including but not limited
to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors
or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or
otherwise arising from out of or in connection with the software or the use or other dealings in the software"""
_BSD_END = """this software is provided by {8} as is and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed"""

#: (label, weight, template): standard license texts weigh 1, short notices less.
TEMPLATES = (
    ("mit", 1.0, "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files the software to deal in the software without restriction including without "
     "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
     "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
     "copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or "
     f"substantial portions of the software {_WARRANTY}"),
    ("isc", 1.0, "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee "
     "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", 1.0, "redistribution and use in source and binary forms with or without modification are permitted provided "
     "that the following conditions are met [[1]] redistributions of source code must retain the above copyright notice "
     "this list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the "
     "above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
     "materials provided with the distribution [[[[3]] neither the name of {12} nor the names of its contributors may "
     "be used to endorse or promote products derived from this software without specific prior written permission]] "
     + _BSD_END),
    ("apache-2.0", 1.0, "subject to the terms and conditions of this license each contributor hereby grants to you a "
     "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare "
     "derivative works of publicly display publicly perform sublicense and distribute the work and such derivative works "
     "in source or object form"),
    ("bsl-1.0", 1.0, "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
     "software and accompanying documentation covered by this license the software to use reproduce display distribute "
     "execute and transmit the software and to prepare derivative works of the software"),
    ("unlicense", 1.0, "this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", 0.9, "under the [[terms of the]] boost software license version 1 0"),
    ("apache-2.0", 0.9, "licensed under the apache license version 2 0 [[the license]]"),
    ("mit", 0.8, "[[released]] [[licensed]] under the [[terms of the]] mit license"),
    ("bsd", 0.8, "[[released]] [[licensed]] under the [[terms of the]] [[2 clause]] [[3 clause]] [[new]] bsd license"),
    ("gpl", 0.9, "under the [[terms of the]] gnu general public license [[as published by the free software "
     "foundation]] [[either]] [[version 2]] [[version 3]] [[of the license]] [[or at your option any later version]]"),
    ("lgpl", 0.9, "under the [[terms of the]] gnu lesser general public license"),
    ("mpl-2.0", 0.9, "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", 0.8, "licensed under [[a]] [[the]] cc by nc [[sa]] [[nd]] [[4 0]]"),
    ("cc-by", 0.8, "licensed under [[a]] [[the]] cc by [[sa]] [[nd]] 4 0"),
    ("cc-by", 0.8, "creative commons attribution [[sharealike]] [[share alike]] [[noderivatives]] [[noderivs]] 4 0"),
    ("cc-by", 0.8, "creative commons attribution [[sharealike]] [[share alike]] [[noderivatives]] [[noderivs]] 3 0"),
    ("cc-by-nc", 0.8, "creative commons attribution noncommercial [[sharealike]] [[share alike]] [[noderivatives]] "
     "[[noderivs]]"),
    ("cc-by-nc", 0.8, "creative commons attribution non commercial [[sharealike]] [[share alike]] [[noderivatives]] "
     "[[noderivs]]"),
    ("spdx", 0.8, "spdx license identifier {1}"),
)
#: Every template has one of these in its mandatory wording.
_TRIGGERS = (b"licen", b"permission", b"redistribution", b"unencumbered", b"attribution")


class TokenAutomaton:
    """Automaton of one template. States are numbers; the last one accepts."""

    def __init__(self, template: str) -> None:
        self.word: list[dict[bytes, int]] = [{}]
        self.skip: list[list[int]] = [[]]
        self.any: list[bool] = [False]
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.word) - 1
            if part == "[[":
                opened.append(here)
                continue
            if part == "]]":
                self.skip[opened.pop()].append(here)
                continue
            if part[0] == "{":
                start = here
                for _ in range(int(part[1:-1])):
                    self.any[-1] = True
                    self._state()
                    self.skip[start].append(len(self.word) - 1)
                continue
            self._state()
            self.word[here][part.encode()] = here + 1
        self.final = len(self.word) - 1
        self.first = {word for state in self._reach({0}) for word in self.word[state]}

    def _state(self) -> None:
        self.word.append({})
        self.skip.append([])
        self.any.append(False)

    def _reach(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.skip[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def end(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted run of words from start, or -1."""
        states, end = self._reach({0}), -1
        for at in range(start, len(words)):
            states = self._reach({self.word[s][words[at]] for s in states if words[at] in self.word[s]}
                                 | {s + 1 for s in states if self.any[s]})
            if not states:
                break
            if self.final in states:
                end = at + 1
        return end


class LicenseScanner:
    """Finds phrases and templates in one text at a time."""

    def __init__(self, phrases: Mapping[str, str], templates: tuple[tuple[str, float, str], ...]) -> None:
        self.phrases = [(p.encode().split(), label) for p, label in phrases.items()]
        between = rb"[^0-9a-z\x80-\xff]+"
        self.search = [re.compile(between.join(map(re.escape, words))).search for words, _ in self.phrases]
        self.automata = [(label, weight, TokenAutomaton(text)) for label, weight, text in templates]

    def scan(self, text: bytes) -> dict[str, object]:
        low = text.lower()
        possible = [find(low) is not None for find in self.search]
        words = WORD.findall(low) if any(possible) or any(t in low for t in _TRIGGERS) else []
        places: list[int] = []
        base: set[str] = set()
        for (phrase, label), there in zip(self.phrases, possible, strict=True):
            if there:
                found = [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
                places += found
                base |= {label} if found else set()
        labels, score = set(base), 0.5 if base else 0.0
        for label, weight, automaton in self.automata if words else ():
            if any(w in automaton.first and automaton.end(words, i) > 0 for i, w in enumerate(words)):
                labels.add(label)
                score = max(score, weight)
        return {
            "n_words": count_words(text), "n_base": len(places),
            "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": score,
        }


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")
_ARROW = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())])


def find_licenses(text: Column, phrases: Mapping[str, str] | None = None, templates: tuple = TEMPLATES) -> Column:
    """License findings of a text column, as a struct.

    ``n_base`` counts the places of all phrases and ``first_word`` and ``last_word`` are the smallest and largest of
    them, in words from 0. ``labels`` adds the labels of accepted templates; ``score`` is the best weight found. Null
    and empty texts have no words and no labels.
    """
    scanner = LicenseScanner(PHRASES if phrases is None else phrases, templates)

    def scan(column: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text) for text in utf8(column)], type=_ARROW)

    scan.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, RESULT)(text)


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License findings of every document."""
    small_batches(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", find_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
