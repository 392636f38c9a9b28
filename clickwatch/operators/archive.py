"""Keeping the alert archive clean: collapse rewritten alerts and upsert new runs.

An alert is identified by ``(rule, alert_key, window_start, impression_id)``,
where a null impression id (CTR rules) matches null. Restarts can write an alert
again, either identically or later with the same key; the latest copy wins, ties
going to the greatest line text.

Both operations are one aggregation or one join keyed on the alert key, so the
archive is shuffled once; the struct maximum that picks the latest copy has a
partial phase, so a key with many copies is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_KEY = ["rule", "alert_key", "window_start", "impression_id"]
VALUE_COLUMNS = ["window_end", "metric", "clicks", "line", "bucket"]


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One row per alert key with the latest copy's values and ``copies``, the number
    of archive rows under that key (exact repeats included)."""
    latest = F.max(F.struct("written_at", "line", *[c for c in VALUE_COLUMNS if c != "line"]))
    agg = archive.groupBy(*ALERT_KEY).agg(latest.alias("_l"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        *ALERT_KEY, *[F.col(f"_l.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_l.written_at").alias("written_at"), "copies",
    )


def merge_into_archive(archive: DataFrame, run_alerts: DataFrame) -> DataFrame:
    """The archive's new content after upserting ``run_alerts`` (with line and bucket).

    Keys of the run take the run's values (``origin`` 'both' when the archive had
    the key, else 'run'); keys only in the archive keep their latest copy
    (``origin`` 'archive'). Each key appears once.
    """
    old = dedupe_archive(archive).select(*ALERT_KEY, *[F.col(c).alias(f"_a_{c}") for c in VALUE_COLUMNS])
    new = (run_alerts.select(*ALERT_KEY, *VALUE_COLUMNS)
           .groupBy(*ALERT_KEY).agg(F.max(F.struct(*VALUE_COLUMNS)).alias("_r"))
           .select(*[F.col(c).alias(f"_r_{c}") for c in ALERT_KEY], "_r"))
    cond = None
    for c in ALERT_KEY:
        term = old[c].eqNullSafe(new[f"_r_{c}"])
        cond = term if cond is None else cond & term
    j = old.join(new, cond, "full_outer")
    in_run = F.col("_r").isNotNull()
    in_archive = F.col("rule").isNotNull()
    keys = [F.when(in_run, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c) for c in ALERT_KEY]
    vals = [F.when(in_run, F.col(f"_r.{c}")).otherwise(F.col(f"_a_{c}")).alias(c) for c in VALUE_COLUMNS]
    origin = F.when(in_run & in_archive, "both").when(in_run, "run").otherwise("archive").alias("origin")
    return j.select(*keys, *vals, origin)
