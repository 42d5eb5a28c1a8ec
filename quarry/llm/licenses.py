"""License scans: templates with optional and replaceable wording, run as token automata."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import byte_table, schema_with, slices, words
from quarry.llm.license_templates import LICENSES, PHRASES
from quarry.session import table

#: Words are digits, letters and all beyond ASCII; A-Z count as lower case.
WORD_BYTES = byte_table(lower=True, blank="".join(chr(c) for c in range(128) if not chr(c).isalnum()))

PLACE = "array<struct<label: string, start: long, stop: long>>"


def split_words(text: str) -> list[str]:
    """The words of a short text, by the same rule as for documents."""
    return WORD_BYTES[np.frombuffer(text.encode(), np.uint8)].tobytes().decode().split()


@dataclass
class Automaton:
    """States are numbered from 0.  ``words[s]`` leads from a state by a word, ``other[s]`` by any
    word, and ``skips[s]`` without one.  The last state accepts."""

    words: list[dict[str, int]] = field(default_factory=lambda: [{}])
    other: list[int | None] = field(default_factory=lambda: [None])
    skips: list[list[int]] = field(default_factory=lambda: [[]])

    def step(self, word: str | None) -> None:
        """Go on by this word, or by any if it is None."""
        if word is None:
            self.other[-1] = len(self.words)
        else:
            self.words[-1][word] = len(self.words)
        self.words.append({})
        self.other.append(None)
        self.skips.append([])

    def reach(self, states: set[int]) -> set[int]:
        """These states and those that skips lead to."""
        found, left = set(states), list(states)
        while left:
            for s in self.skips[left.pop()]:
                if s not in found:
                    found.add(s)
                    left.append(s)
        return found

    def first_words(self) -> set[str]:
        return {w for s in self.reach({0}) for w in self.words[s]}

    def longest(self, text: list[str], start: int) -> int | None:
        """Where the longest accepted wording that begins at ``start`` ends, if there is one."""
        states, end, last = self.reach({0}), None, len(self.words) - 1
        for i in range(start, len(text)):
            ways = [self.words[s].get(text[i]) for s in states] + [self.other[s] for s in states]
            states = self.reach({s for s in ways if s is not None})
            if not states:
                break
            if last in states:
                end = i + 1
        return end


def compile_template(markup: str) -> Automaton:
    """Turn a template into an automaton: ``[...]`` may be missing, ``{n}`` is up to n words of any kind.

    All else is mandatory and must match word by word.  A template must begin with a word, which may be optional."""
    automaton, opened = Automaton(), []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", markup):
        if part == "[":
            opened.append(len(automaton.words) - 1)
        elif part == "]":
            automaton.skips[opened.pop()].append(len(automaton.words) - 1)
        elif part[0] == "{":
            start = len(automaton.words) - 1
            for _ in range(int(part[1:-1])):
                automaton.step(None)
            for s in range(start, len(automaton.words) - 1):
                automaton.skips[s].append(len(automaton.words) - 1)
        else:
            for word in split_words(part):
                automaton.step(word)
    return automaton


def phrase_places(ids: np.ndarray, bounds: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand one after the other inside one text."""
    n = len(ids) - len(phrase) + 1
    if n <= 0 or -1 in phrase:
        return np.zeros(0, np.int64)
    found = np.flatnonzero(np.logical_and.reduce([ids[i:n + i] == w for i, w in enumerate(phrase)]))
    ends = bounds[np.searchsorted(bounds, found, "right")]
    return found[found + len(phrase) <= ends]


def scan(docs: DataFrame, templates: dict[str, str] = LICENSES, phrases: dict[str, str] = PHRASES, text: str = "text") -> DataFrame:
    """Find license wording in whole texts.

    Adds ``n_words``, ``phrases`` (each place of a phrase) and ``licenses`` (each longest match of
    a template), as lists of label, start and stop in words from 0.  A null text has no words;
    columns of these names are replaced."""
    docs = docs.drop("n_words", "phrases", "licenses")
    automata = {label: compile_template(markup) for label, markup in templates.items()}
    names = {label: split_words(phrase) for phrase, label in phrases.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, bounds, distinct = words(batch[text], WORD_BYTES)
            number = lambda w, known=distinct: known.index(w).as_py()
            named: list[list[dict]] = [[] for _ in range(len(batch))]
            matched: list[list[dict]] = [[] for _ in range(len(batch))]
            for label, phrase in names.items():
                for at in phrase_places(ids, bounds, [number(w) for w in phrase]):
                    doc = int(np.searchsorted(bounds, at, "right")) - 1
                    named[doc].append({"label": label, "start": at - bounds[doc], "stop": at - bounds[doc] + len(phrase)})
            for label, automaton in automata.items():
                free = 0
                for at in np.flatnonzero(np.isin(ids, [number(w) for w in automaton.first_words()])):
                    doc = int(np.searchsorted(bounds, at, "right")) - 1
                    if at >= free and (end := automaton.longest(Words(ids[at:bounds[doc + 1]], distinct), 0)):
                        free = at + end
                        matched[doc].append({"label": label, "start": at - bounds[doc], "stop": free - bounds[doc]})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(bounds)), pa.array(named, place), pa.array(matched, place)], [*batch.schema.names, "n_words", "phrases", "licenses"])

    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    return docs.mapInArrow(search, schema_with(docs, f"n_words long, phrases {PLACE}, licenses {PLACE}"))


class Words:
    """A text's words, looked up one at a time."""

    def __init__(self, ids: np.ndarray, distinct: pa.Array):
        self.ids, self.distinct = ids, distinct

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, i: int) -> str:
        return self.distinct[int(self.ids[i])].as_py()


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license phrases and notices in every document, and the share of its words that notices take."""
    found = scan(table(spark, tables, "documents").select("doc_id", "text"))
    labels = lambda column: F.col(f"{column}.label")
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    covered = F.aggregate("licenses", F.lit(0).cast("long"), lambda n, x: n + x.stop - x.start)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(labels("phrases")).alias("base_labels"), joined(F.concat(labels("phrases"), labels("licenses"))).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.try_divide(covered, "n_words"), F.lit(0.0))).alias("score"))
