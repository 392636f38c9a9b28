"""Licence scan: ordered signature rules behind a keyword prefilter.

Texts are read as words in lower case (A-Z only). One automaton looks for the
rules' keywords; only rules with a keyword in the text run their expression. Of
overlapping findings, one that lies within another of higher priority, or within
a longer one of the same priority, is dropped: "general public license" within
"gnu affero general public license" doesn't count. A few base phrases are counted
wherever they stand, whatever the rules say.

Defined cases: null and empty texts have no words, no places and score 0; repeated
rows are scanned alike; text over any length is scanned whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from clickwatch.llm.license_rules import SCORES, Rule, rules
from clickwatch.llm.texts import text_udf

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
STRETCH = 256
# Digits, lower-case letters and everything beyond ASCII are parts of words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@lru_cache(maxsize=1)
def _automaton() -> tuple[ahocorasick.Automaton, list[Rule]]:
    ordered = rules()
    phrases: dict[str, list[int]] = {phrase: [] for phrase in BASE_PHRASES}
    for number, rule in enumerate(ordered):
        for keyword in rule.keywords:
            phrases.setdefault(keyword, []).append(number)
    automaton = ahocorasick.Automaton()
    for phrase, numbers in phrases.items():
        automaton.add_word(f" {phrase} ", (phrase, numbers))
    automaton.make_automaton()
    return automaton, ordered


def _word_numbers(line: str, places: list[int]) -> dict[int, int]:
    """Number of the word that begins after each of these spaces, in one walk over the line."""
    found, at, number = {}, 0, -1
    for place in sorted(set(places)):
        number += line.count(" ", at, place + 1)
        found[place], at = number, place + 1
    return found


def _uncontained(spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drop each (priority, start, end, label) that lies within one of higher priority or of more length."""
    kept: dict[int, list[tuple[int, int, int, str]]] = {}
    for span in sorted(spans, key=lambda s: (-s[0], s[1] - s[2], s)):
        # No notice is longer than a stretch, so only this and the one before can hold it.
        stretch = span[1] // STRETCH
        if not any(a <= span[1] and span[2] <= b for k in (stretch - 1, stretch) for _, a, b, _ in kept.get(k, ())):
            kept.setdefault(stretch, []).append(span)
    return sorted((span for spans in kept.values() for span in spans), key=lambda s: s[1:])


def scan(text: str) -> dict:
    """Word count, base places and findings of one text; positions count words from 0."""
    words = text.encode().translate(_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    automaton, ordered = _automaton()
    places, labels, likely = [], set(), set()
    for end, (phrase, numbers) in automaton.iter(line):
        likely.update(numbers)
        if phrase in BASE_PHRASES:
            places.append(end - len(phrase) - 1)
            labels.add(BASE_PHRASES[phrase])
    kept = _uncontained(
        [
            (ordered[number].priority, match.start(), match.end(), ordered[number].label)
            for number in likely
            for match in ordered[number].pattern.finditer(line)
        ]
    )
    number = _word_numbers(line, places + [start - 1 for _, start, _, _ in kept])
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": number[min(places)] if places else None,
        "last_word": number[max(places)] if places else None,
        "base_labels": ",".join(sorted(labels)),
        "labels": ",".join(sorted(labels | {label for *_, label in kept})),
        "score": max([SCORES[priority] for priority, *_ in kept], default=SCORES[1] if places else 0.0),
        "findings": [
            {"label": label, "first": number[start - 1], "words": line.count(" ", start, end) + 1}
            for _, start, end, label in kept
        ],
    }


def license_scan() -> Callable[[Column], Column]:
    """Column function with the fields of ``scan``; ``findings`` are the spans that the rules leave."""
    whole, text = pa.int64(), pa.string()
    finding = pa.struct([("label", text), ("first", whole), ("words", whole)])
    kind = pa.struct(
        [
            *((name, whole) for name in ("n_words", "n_base", "first_word", "last_word")),
            *((name, text) for name in ("base_labels", "labels")),
            ("score", pa.float64()),
            ("findings", pa.list_(finding)),
        ]
    )
    return text_udf(
        lambda texts: pa.array(list(map(scan, texts.to_pylist())), kind),
        "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string,"
        " score: double, findings: array<struct<label: string, first: long, words: long>>>",
    )
