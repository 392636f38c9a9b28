"""Epoch-aligned sliding windows over epoch seconds.

A window is ``[s, s + size)`` for every ``s`` that is a multiple of ``slide``
seconds since the epoch. An event at ``t`` belongs to every window holding it,
that is ``ceil(size / slide)`` windows at most. Windows are kept as epoch-second
longs rather than timestamp structs so that the arithmetic does not depend on the
session time zone and matches the alert files exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_starts(ts: str | Column, size: int, slide: int) -> Column:
    """Array of the starts of every window holding ``ts`` (ascending)."""
    if size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive")
    t = F.col(ts) if isinstance(ts, str) else ts
    last = t - F.pmod(t, F.lit(slide))
    span = ((size - 1) // slide) * slide
    starts = F.sequence(last - F.lit(span), last, F.lit(slide))
    if size % slide == 0:
        # Every generated window holds t; the array stays a code-generated expression.
        return starts
    # With a slide that does not divide the size the earliest start may miss t.
    return F.filter(starts, lambda s: s + F.lit(size) > t)


def explode_windows(df: DataFrame, ts: str, size: int, slide: int,
                    start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """One row per (input row, window holding its ``ts``), with window bounds added.

    Rows with a null ``ts`` belong to no window and are dropped.
    """
    out = df.where(F.col(ts).isNotNull()).withColumn(start_col, F.explode(window_starts(ts, size, slide)))
    return out.withColumn(end_col, F.col(start_col) + F.lit(size))


def hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour that holds an epoch second."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t - F.pmod(t, F.lit(3600))


@dataclass(frozen=True)
class WindowHook:
    """What a detector adds around its (event, window) rows.

    In batch it adds nothing and the detector aggregates with ``groupBy().agg()``.
    A stream uses it to keep the arrival columns (``carry``), drop (event, window)
    rows that arrived too late (``transform``) and replace the aggregation step by
    one that emits each window once, when it can no longer change (``aggregate``,
    called as ``aggregate(rows, group_columns, kind, options)`` and returning the
    same columns as the batch aggregate). The detector code is otherwise shared.
    """

    carry: Sequence[str] = ()
    transform: Callable[[DataFrame], DataFrame] | None = field(default=None)
    aggregate: Callable[..., DataFrame] | None = field(default=None)

    def apply(self, df: DataFrame) -> DataFrame:
        return self.transform(df) if self.transform is not None else df
