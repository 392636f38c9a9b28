"""Phrases whose words stand together far more often than each part does: collocations by language.

Counting works on sorted streams. Every place in the texts gives its first words (the
head) and the word after them, so a stream sorted by head and next word holds the counts
of the longest phrases and of their heads side by side, and one pass adds them up.

Every way to cut a phrase in two needs the count of its first part and of its rest. The
cuts are merged with the counts twice, once in order of their first parts (prefix order)
and once in order of their rests (suffix order). Both sides run through in step, sorted,
and no table of counts has to fit into memory. The same cuts tell how often a phrase is
part of one that is a word longer.

Defined cases: a null text is empty, a null language is ``und``; phrases don't reach over
punctuation or line ends; repeated rows count each time; a table without words gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.texts import WORD_SLICE_BYTES, byte_slices, dense, filled, words_of

# What ends a piece of text, within which phrases are counted.
PIECE_END = r"[.,;:!?\x0A-\x0D]+"
ROWS_AT_ONCE = 100_000
PARTS = 256


def heads_and_next(langs: pa.Array, texts: pa.Array, longest: int) -> Iterator[pa.RecordBatch]:
    """``key, n``: how often each head of ``longest - 1`` words goes before each word, by language.

    A key is head, next word and language with tabs between, which no word holds. The next
    word is empty where a piece ends. Shorter phrases are heads of their own with an empty
    next word; the head of no words counts all words.
    """
    # A piece's end becomes a word of its own, which no real word can equal.
    pieces = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_END, " . ")
    rows, words, dictionary = words_of(pieces)
    of_text = pc.fill_null(langs, "und").dictionary_encode()
    lang = of_text.indices.to_numpy().astype(np.int64)[rows]
    stop, end = pc.index(dictionary, ".").as_py(), len(dictionary)
    # One more word: the empty one, for what follows a piece's last word.
    dictionary = pa.concat_arrays([dictionary, pa.array([""], dictionary.type)])
    words = np.where(words == stop, end, words)

    def counted(names: np.ndarray, n: int, at: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        """The phrases of ``size`` words and what follows, by one place of each."""
        example = np.zeros(n, np.int64)
        example[names] = at
        count = np.bincount(names, minlength=n).astype(np.int64)
        # Neighbours that begin alike take less room in the shuffle.
        order = np.argsort(words[example] * (end + 1) + words[np.minimum(example + 1, len(words) - 1)])
        example, count = example[order], count[order]
        for low in range(0, n, ROWS_AT_ONCE):
            first = example[low : low + ROWS_AT_ONCE]
            parts = [dictionary.take(pa.array(words[first + i])) for i in range(size)]
            head = pc.binary_join_element_wise(*parts, " ") if size else pa.array([""] * len(first), pa.string())
            after = following[first] if size == longest - 1 else np.full(len(first), end)
            of_lang = of_text.dictionary.take(pa.array(lang[first]))
            key = pc.binary_join_element_wise(head, dictionary.take(pa.array(after)), of_lang, "\t")
            yield pa.RecordBatch.from_arrays([key, pa.array(count[low : low + ROWS_AT_ONCE])], ["key", "n"])

    at, following = np.flatnonzero(words != end), np.full(len(words), end)
    names, n = dense(lang[at])
    yield from counted(names, n, at, 0)
    for size in range(1, longest):
        if size > 1:
            inside = at + size - 1 < len(words)
            inside[inside] = (words[at[inside] + size - 1] != end) & (rows[at[inside] + size - 1] == rows[at[inside]])
            at, names = at[inside], names[inside]
        names, n = dense(names * end + words[at + size - 1])
        if size == longest - 1:
            after = np.flatnonzero(rows[size:] == rows[:-size])
            following[after] = words[after + size]
            names, n = dense(names * (end + 1) + following[at])
        yield from counted(names, n, at, size)


def add_up(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over rows sorted by ``lang, head, next``: ``lang, phrase, n`` of heads, and of heads with their next word.

    Only phrases that occur ``least`` times or more are given, and each language's total.
    """

    def starts(columns: list[pa.Array]) -> np.ndarray:
        """Where a row differs from the one before."""
        new = np.zeros(len(columns[0]), bool)
        new[0] = True
        for column in columns:
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.flatnonzero(new)

    def sums(table: pa.Table, keys: list[str]) -> pa.Table:
        at = starts([table[name].combine_chunks() for name in keys])
        return table.select(keys).take(at).append_column("n", pa.array(np.add.reduceat(table["n"].to_numpy(), at)))

    def frequent(phrases: pa.Table, heads: pa.Table) -> Iterator[pa.RecordBatch]:
        whole = phrases.filter(pc.and_(pc.greater_equal(phrases["n"], least), pc.not_equal(phrases["next"], "")))
        heads = heads.filter(pc.or_(pc.greater_equal(heads["n"], least), pc.equal(heads["head"], "")))
        joined = pc.binary_join_element_wise(whole["head"], whole["next"], " ")
        for lang, phrase, n in ((whole["lang"], joined, whole["n"]), (heads["lang"], heads["head"], heads["n"])):
            yield from pa.table([lang, phrase, n], ["lang", "phrase", "n"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last phrase and head of a batch may go on in the next one.
        phrases = heads = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            new = sums(table if phrases is None else pa.concat_tables([phrases, table]), ["lang", "head", "next"])
            every = table.select(["lang", "head", "n"])
            totals = sums(every if heads is None else pa.concat_tables([heads, every]), ["lang", "head"])
            yield from frequent(new[:-1], totals[:-1])
            phrases, heads = new[-1:], totals[-1:]
        if phrases is not None:
            yield from frequent(phrases, heads)

    return run


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, words, phrase, n`` of all phrases that occur ``least`` times or more, and each language's total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = filled(batch["text"])
            for start, stop in byte_slices(texts, WORD_SLICE_BYTES):
                yield from heads_and_next(batch["lang"][start:stop], texts[start:stop], longest)

    counted = docs.select("lang", "text").mapInArrow(run, "key string, n long")
    # Combined within each slice, so that a frequent head sends one row a slice and next word.
    head = F.substring_index("key", "\t", 1)
    after = F.substring_index(F.substring_index("key", "\t", 2), "\t", -1)
    lang = F.substr("key", F.length(head) + F.length(after) + 3)
    rows = counted.repartition(head).select(lang.alias("lang"), head.alias("head"), after.alias("next"), "n")
    ordered = rows.sortWithinPartitions("head", "lang", "next")
    sums = ordered.mapInArrow(add_up(least), "lang string, phrase string, n long")
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return sums.select("lang", words.alias("words"), "phrase", "n")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language.

    A phrase that occurs ``a`` times scores ``floor(1000000 * a * a / (l * r))`` at its weakest
    cut, where ``l`` and ``r`` count the two parts. It is left out if a phrase that
    holds it has at least ``percent`` of its occurrences; as a longer phrase never occurs
    more often, looking at one more word is enough.
    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the language's words.
    """
    counts = phrase_counts(docs, longest, least).checkpoint()
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), cut.alias("k"))
    cuts = cuts.selectExpr(
        "*", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - words) as rest"
    )
    parts = counts.where("words > 0").hint("merge")
    prefixes = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    suffixes = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(prefixes, ["lang", "first"]).join(suffixes, ["lang", "rest"])
    # Exact beyond 64 bits.
    score = F.expr("(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    found = scored.groupBy("lang", "words", "phrase", "a").agg(weakest)
    # A phrase within one that is a word longer is its first part or its rest.
    longer = cuts.where("words > 2")
    within = longer.where("k = words - 1").select("lang", F.col("first").alias("phrase"), "a").union(
        longer.where("k = 1").select("lang", F.col("rest").alias("phrase"), "a")
    )
    within = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer")).hint("merge")
    kept = found.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)
    )
    # The best of each part of a language first, so that no task ranks all phrases of one.
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for parts in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*parts).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
