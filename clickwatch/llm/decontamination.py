"""Benchmark decontamination: test items that stand in documents, small edits included.

An item of m characters may differ by m / ``CHARS_PER_ERROR`` edits. Cut into one
piece more than that budget, at least one piece must then stand in the document
unchanged. One automaton finds the pieces of all items in a single pass over each
whole text; where a piece hits, Myers' bit-parallel algorithm measures the edit
distance between the item and the text around it.

Items and texts are compared in lower case, with every run of other characters
than letters and digits as one space. The items are the query set: they are
taken in blocks of bounded size, and each block is compared with all documents.

Defined cases: null texts and items hold nothing; an item under ``LEAST_CHARS``
characters is no evidence and is skipped; equal items are reported each under
their own id, also without one; repeated rows are reported alike; an empty table on either side
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.texts import text_udf

CHARS_PER_ERROR = 12
# Shorter items count only without an error and as whole words; the shortest are too common to tell anything.
LEAST_FOR_ERRORS, LEAST_CHARS = 40, 15
# From here on scripts write no spaces between words, and a character says as much as two letters.
WIDE = "\u2e80"
# Characters of items that one automaton holds.
BLOCK_CHARS = 2_000_000

_OTHER = re.compile(r"[\W_]+")
_ASCII = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def normalise(text: str) -> str:
    """Lower case, with single spaces for whatever isn't a letter or digit."""
    text = text.lower()
    if text.isascii():
        return b" ".join(text.encode().translate(_ASCII).split()).decode()
    return _OTHER.sub(" ", text).strip()


def errors(item: str) -> int:
    """The number of edits that an item may have."""
    return len(item) // CHARS_PER_ERROR if len(item) >= LEAST_FOR_ERRORS else 0


def usable(item: str) -> bool:
    """Whether a normalised item is long enough to be searched."""
    return len(item) + sum(char >= WIDE for char in item) >= LEAST_CHARS


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether a part of a normalised text begins and ends with a word, where words have spaces between."""
    return all(
        at in (0, len(text)) or " " in text[at - 1 : at + 1] or max(text[at - 1 : at + 1]) >= WIDE for at in (start, stop)
    )


def edit_search(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between the item and any part of the text, and where that part ends.

    Myers' algorithm: the differences down one column of the distance table are
    the bits of two whole numbers, and one text character updates them all.
    """
    masks: dict[str, int] = {}
    for at, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << at
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, char in enumerate(text, 1):
        match = masks.get(char, 0)
        zero = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(zero | up)), up & zero
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(zero | rise)), rise & zero
        if distance < best:
            best, end = distance, at
    return best, end


class Matcher:
    """The pieces of a block of (item_id, normalised text) in one automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.automaton = None

    def build(self) -> None:
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            n = errors(item) + 1
            cuts = [len(item) * k // n for k in range(n + 1)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[start:stop], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def __getstate__(self) -> dict:
        return {"items": self.items, "automaton": None}  # built once in each worker

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, distance, start, length) of each item's best place in a text, in order of place.

        Places count normalised characters.
        """
        if self.automaton is None:
            self.build()
        text = normalise(text)
        likely: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for number, start in places:
                likely.setdefault(number, set()).add(end + 1 - size - start)
        found = []
        for number, starts in likely.items():
            item_id, item = self.items[number]
            budget = errors(item)
            if len(item) < LEAST_FOR_ERRORS:
                whole = [start for start in sorted(starts) if whole_words(text, start, start + len(item))]
                found += [(item_id, 0, start, len(item)) for start in whole[:1]]
                continue
            best = min((*edit_search(item, text[low:high]), low) for low, high in _windows(starts, len(item), budget))
            if best[0] <= budget:
                start = max(0, best[2] + best[1] - len(item))
                found.append((item_id, best[0], start, best[2] + best[1] - start))
        return sorted(found, key=lambda hit: hit[2:])


def _windows(starts: set[int], size: int, budget: int) -> Iterator[tuple[int, int]]:
    """Text ranges that hold the item if it begins near one of the starts; near starts share one."""
    low = high = None
    for start in sorted(starts):
        if high is not None and start - budget <= high - size:
            high = start + size + budget
            continue
        if high is not None:
            yield max(0, low), high
        low, high = start - budget, start + size + budget
    if high is not None:
        yield max(0, low), high


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The usable items in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for item_id, text in items.where("text is not null").select("item_id", "text").orderBy("item_id").toLocalIterator():
        item = normalise(text)
        if usable(item):
            block.append((item_id, item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(docs: DataFrame, columns: list, items: list[tuple[int, str]], item_type: str) -> DataFrame:
    matcher = Matcher(items)

    def find(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(names, hit, strict=True)) for hit in matcher.find(text)] for text in texts.to_pylist()]
        return pa.array(found, kind)

    names = ["item_id", "distance", "start", "length"]
    id_type = pa.string() if item_type == "string" else pa.int64()
    kind = pa.list_(pa.struct([("item_id", id_type), *((name, pa.int64()) for name in names[1:])]))
    sql = "string" if item_type == "string" else "long"
    search = text_udf(find, f"array<struct<item_id: {sql}, distance: long, start: long, length: long>>")
    return docs.select(*columns, search(F.col("text")).alias("_hits"))


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, start, length`` for every item that a document holds.

    ``start`` and ``length`` count characters of the normalised text.
    """
    item_type = dict(items.dtypes)["item_id"]
    found = [
        _search(docs, ["doc_id"], block, item_type).select("doc_id", F.inline("_hits")) for block in _blocks(items)
    ]
    if not found:
        return _search(docs.limit(0), ["doc_id"], [], item_type).select("doc_id", F.inline("_hits"))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; a narrow pass for each block of items."""
    item_type = dict(items.dtypes)["item_id"]
    for block in _blocks(items):
        matched = _search(docs, [F.struct("*").alias("_row")], block, item_type)
        docs = matched.where(F.size("_hits") == 0).select("_row.*")
    return docs
