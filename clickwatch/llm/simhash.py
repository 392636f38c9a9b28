"""SimHash near-duplicates: fingerprints, linked by a join over binary tries.

Two fingerprints link if they differ in at most ``MAX_BITS`` of 64 bits. Then one
of their four 16-bit blocks is equal, so each distinct fingerprint is dealt out
four times, by block and value, with that block turned to the front. A task then
walks the trie of its fingerprints from the root with pairs of nodes: both
children meet both children, a differing bit is added to the pair's sum, and a
pair whose sum exceeds the limit is dropped with everything below it. Front blocks
may not differ at all.

Equal fingerprints are one row before the join. A block value that very many
distinct fingerprints share is cut into chunks, and each pair of chunks is a task
of its own. A task reports one link per fingerprint, to the root of its component
there, not all pairs.

Defined cases: texts without words (null, empty, white space) have fingerprint 0
and link like any other; with one or two words these are the only shingle; equal
texts share a component; rows without an id belong to none (null component).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickwatch.llm.components import components
from clickwatch.llm.texts import text_udf

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS, BLOCK = 64, 16
# Distinct fingerprints of one block value that a single task compares; more are cut into chunks.
CHUNK = 50_000
# Node pairs that are walked at once.
WIDTH = 1 << 20


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: each bit is set if it is in over half of the shingles' hashes."""
    words = text.lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][: max(1, len(words) - size + 1)]
    stops = ends[min(size, len(words)) - 1 :].tolist()
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts)
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255 * 64):
        # One byte a bit; up to 255 rows are added eight bits at a time without overflow.
        bits = np.unpackbits(hashes[at : at + 255 * 64].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        parts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        counts += parts.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    found = [simhash(text) for text in texts.cast(pa.binary()).to_pylist()]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def trie_links(prints: np.ndarray, groups: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint, the index of its component's first one within its group.

    ``prints`` are unsigned, distinct and ascending within each group; ``groups``
    ascend, and a group's fingerprints agree in their first block. Components come
    from links of at most ``limit`` differing bits.
    """
    roots = np.arange(len(prints))
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if len(groups) else np.zeros(0, int)
    stops = np.append(starts[1:], len(prints))
    # Columns: first node from, to; second node from, to; differing bits so far.
    todo = [(BITS - BLOCK - 1, np.stack([starts, stops, starts, stops, np.zeros_like(starts)], 1).astype(np.int64))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        bit, pairs = todo.pop()
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        if single.any():
            a, b = pairs[single, 0], pairs[single, 2]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= limit
            roots = _merge(roots, a[near], b[near])
            pairs = pairs[~single]
        if not len(pairs):
            continue
        if len(pairs) > WIDTH:
            todo += [(bit, part) for part in np.array_split(pairs, 1 + len(pairs) // WIDTH)]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a0, a2, b0, b2, spent = pairs.T
        a1 = a2 - (ones[bit][a2] - ones[bit][a0])
        b1 = b2 - (ones[bit][b2] - ones[bit][b0])
        twice = a0 != b0  # a node paired with itself has one mixed pair of children, not two
        below = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, spent], 1),
                np.stack([a1, a2, b1, b2, spent], 1),
                np.stack([a0, a1, b1, b2, spent + 1], 1),
                np.stack([a1, a2, b0, b1, spent + 1], 1)[twice],
            ]
        )
        alive = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= limit)
        alone = (below[:, 0] == below[:, 2]) & (below[:, 1] - below[:, 0] == 1)
        todo.append((bit - 1, below[alive & ~alone]))
    return roots


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of a[i] and b[i]; every entry then points to its component's first index."""
    while True:
        first, second = roots[a], roots[b]
        apart = first != second
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        low, high = np.minimum(first, second)[apart], np.maximum(first, second)[apart]
        roots = roots.copy()
        roots[high] = low
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, value, pair, turned, node), sorted, with each group whole -> links (a, b)."""
    waiting: list[np.ndarray] = []

    def solve(rows: np.ndarray) -> pa.RecordBatch:
        same = (rows[1:, :3] == rows[:-1, :3]).all(axis=1)
        groups = np.concatenate(([0], np.cumsum(~same)))
        roots = trie_links(rows[:, 3].view(np.uint64), groups)
        linked = roots != np.arange(len(roots))
        return pa.RecordBatch.from_arrays([pa.array(rows[linked, 4]), pa.array(rows[roots[linked], 4])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(np.stack([column.to_numpy().astype(np.int64) for column in batch.columns], 1))
        if sum(map(len, waiting)) >= 2 * CHUNK:
            rows = np.concatenate(waiting)
            last = int(np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))[-1:].sum()) + 1
            if (rows[0, :3] != rows[-1, :3]).any():
                yield solve(np.ascontiguousarray(rows[:last]))
                rows = rows[last:]
            waiting = [rows]
    if waiting:
        yield solve(np.concatenate(waiting))


def near_links(prints: DataFrame) -> DataFrame:
    """Distinct ``fingerprint`` with a ``node`` id each -> links (a, b) that connect the near ones."""
    turned = [
        F.struct(
            F.lit(block).alias("block"),
            F.shiftleft("fingerprint", BLOCK * block)
            .bitwiseOR(F.shiftrightunsigned("fingerprint", (BITS - BLOCK * block) % BITS))
            .alias("turned"),
        )
        for block in range(BITS // BLOCK)
    ]
    rows = prints.select("node", F.inline(F.array(*turned))).withColumn(
        "value", F.shiftrightunsigned("turned", BITS - BLOCK)
    )
    # At most 4 * 65,536 counts, and only those of values that are too frequent for one task.
    sizes = rows.groupBy("block", "value").agg(F.count("*").alias("n")).where(F.col("n") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("n") / CHUNK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("turned"), chunks).cast("int")
    # Chunk i meets chunk j in the task (i, j), i <= j; with one chunk there is only (0, 0).
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.least("own", other) * F.col("chunks") + F.greatest("own", other),
    )
    dealt = (
        rows.join(F.broadcast(sizes), ["block", "value"], "left")
        .withColumns({"chunks": chunks})
        .withColumn("own", own)
        .select("block", "value", F.explode(pairs).alias("pair"), "turned", "node")
    )
    return (
        dealt.repartition("block", "value", "pair")
        .sortWithinPartitions("block", "value", "pair", "turned")
        .mapInArrow(_links, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id that links reach, the own one included.

    ``fingerprint`` has 16 lower-case hex digits.
    """
    prints = docs.select("doc_id", text_udf(_fingerprints, "long")(F.col("text")).alias("fingerprint")).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = distinct.checkpoint()
    roots = components(near_links(distinct))
    known = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("node").alias("component_id"))
    named = known.join(smallest, "root").select("fingerprint", "component_id")
    whole = prints.join(named, "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return whole.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), component.alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate of smaller id.

    Rows without an id stay. Rows that share an id are one document.
    """
    extra = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
