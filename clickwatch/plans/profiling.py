"""The offline profiling job over an event dump, for choosing thresholds.

``write_profile`` computes the delay and click-through tables of every user and IP
once and writes them; the headline figures, the histograms and the density curves
are then taken from these tables, which are far smaller than the dump. Each
headline figure is an aggregate of its own, attached as a scalar subquery, so
there is no join and no driver-side step.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.expressions import is_click, is_display, plain_ratio
from clickwatch.operators import distribution as D
from clickwatch.operators import profile as P

KEYS = ("uid", "ip")
# Bandwidth of the click-through curve per key; None leaves it to Scott's rule.
CTR_BANDWIDTH = {"uid": 0.1, "ip": None}
CHART_COLUMNS = ["position", "lo", "hi", "n", "density"]


def write_profile(events: DataFrame, root: str) -> None:
    """Write the whole profile under ``root``: ``ctr_<key>`` and ``delay_<key>`` for users and
    IPs, the one-row ``summary``, and ``charts`` (see ``read_charts``)."""
    spark = events.sparkSession
    tables = {f"ctr_{key}": P.lifetime_ctr(events, key) for key in KEYS}
    tables |= {f"delay_{key}": P.click_delay_stats(P.click_delay(events, key), key) for key in KEYS}
    _write_side_by_side(tables, root)
    ctr, delay = ({key: spark.read.parquet(f"{root}/{table}_{key}") for key in KEYS} for table in ("ctr", "delay"))
    rest = {"summary": profile_summary(events, ctr["uid"], ctr["ip"])}
    for key in KEYS:
        rest |= {f"charts/chart={chart}/key_column={key}": rows for chart, rows in profile_charts(key, ctr[key], delay[key]).items()}
    _write_side_by_side(rest, root)


def _write_side_by_side(tables: dict[str, DataFrame], root: str) -> None:
    """Write small tables at the same time, so that the cluster isn't idle between their short jobs."""
    with ThreadPoolExecutor(8) as pool:
        for written in [pool.submit(rows.write.parquet, f"{root}/{name}") for name, rows in tables.items()]:
            written.result()


def read_charts(spark: SparkSession, root: str) -> DataFrame:
    """The charts of a written profile: ``chart, key_column, position, lo, hi, n, density``."""
    return spark.read.parquet(f"{root}/charts").select("chart", "key_column", *CHART_COLUMNS)


def profile_charts(key: str, ctr: DataFrame, delay: DataFrame) -> dict[str, DataFrame]:
    """The histograms and density curves of one key's tables, by chart name.

    One row per bin or curve point with ``CHART_COLUMNS``. A curve point has
    ``lo = hi`` and no ``n``; the ten-bin histogram has no ``density``.
    """
    bins = {"ctr_histogram": D.histogram(ctr, "ctr", 10).withColumn("density", F.lit(None).cast("double")),
            "delay_distribution": D.density_histogram(delay, "mean_delay"),
            "ctr_distribution": D.density_histogram(ctr, "ctr")}
    curves = {"delay_density": D.kernel_density(delay, "mean_delay"),
              "ctr_density": D.kernel_density(ctr, "ctr", CTR_BANDWIDTH[key])}
    charts = {name: df.toDF(*CHART_COLUMNS) for name, df in bins.items()}
    for name, df in curves.items():
        charts[name] = df.select("point_index", "point", "point", F.lit(None).cast("long"), "density").toDF(*CHART_COLUMNS)
    return charts


def profile_summary(events: DataFrame, uid_ctr: DataFrame | None = None, ip_ctr: DataFrame | None = None) -> DataFrame:
    """``events, clicks, displays, impressions, max_events_per_impression, global_ctr,
    users, ips, heavy_ctr_min, heavy_ctr_max, single_clicker_mean_ctr``.

    The lifetime click-through tables may be passed where they exist already.
    """
    imp = P.impression_sizes(events).agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.max("events").alias("mx")).alias("s")).select("s").scalar()
    uid_ctr = P.lifetime_ctr(events, "uid") if uid_ctr is None else uid_ctr
    ip_ctr = P.lifetime_ctr(events, "ip") if ip_ctr is None else ip_ctr
    users = uid_ctr.agg(F.count(F.lit(1)).alias("v")).select("v").scalar()
    ips = ip_ctr.agg(F.count(F.lit(1)).alias("v")).select("v").scalar()
    heavy = P.heavy_clicker_ctr_range(uid_ctr).select(F.struct("min_ctr", "max_ctr").alias("s")).scalar()
    single = P.single_clicker_mean_ctr(uid_ctr).select("mean_ctr").scalar()
    counts = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_click("event_type")).alias("clicks"),
        F.count_if(is_display("event_type")).alias("displays"),
    )
    return counts.select(
        "events", "clicks", "displays",
        imp["n"].alias("impressions"),
        imp["mx"].alias("max_events_per_impression"),
        plain_ratio("clicks", "displays").alias("global_ctr"),
        users.alias("users"),
        ips.alias("ips"),
        heavy["min_ctr"].alias("heavy_ctr_min"),
        heavy["max_ctr"].alias("heavy_ctr_max"),
        single.alias("single_clicker_mean_ctr"),
    )
