"""Session-derived settings: the shared storage root and broadcast bounds.

Jobs that store tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir`` (falling back to the session's
warehouse folder); the library never invents a local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "strata.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and lineage cuts.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set,
    else the session's warehouse folder, ``spark.sql.warehouse.dir``, which is
    where Spark keeps managed tables anyway. On a cluster both name storage
    every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared storage root."""
    return f"{storage_root(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unhinted, so the join falls back to a shuffle join (with AQE skew splitting).
    """
    limit = broadcast_rows(df.sparkSession) if max_rows is None else max_rows
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def broadcast_all_bounded(frames: list[DataFrame], max_rows: int | None = None) -> list[DataFrame]:
    """:func:`broadcast_if_bounded` for several frames with one job for all the size checks.

    Each frame contributes at most ``max_rows + 1`` rows to a single count.
    """
    if not frames:
        return []
    limit = broadcast_rows(frames[0].sparkSession) if max_rows is None else max_rows
    probe = None
    for i, df in enumerate(frames):
        part = df.limit(limit + 1).select(F.lit(i).alias("frame"))
        probe = part if probe is None else probe.unionByName(part)
    counts = {r.frame: r["count"] for r in probe.groupBy("frame").count().collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= limit else df for i, df in enumerate(frames)]
