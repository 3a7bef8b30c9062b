"""Stored tables: scans by path or name, config-driven writes, partitioned
overwrites, staged replacement and keyed upserts on plain Parquet.

Stock Spark has no ``MERGE`` for Parquet, and overwriting a path that the same
plan reads destroys the input. Every replacement therefore writes a complete
new table version into its own folder and only then publishes it by adding a
small pointer file (see "Versioned table folders" below), so the previous
version stays live until the new one is complete. Pointer files go through the
Hadoop ``FileSystem`` of the location, so this works on HDFS and object stores
alike; one writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import WriteSpec
from strata.operators.layout import files_for
from strata.session import broadcast_if_bounded, storage_root


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_table_path(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer table back from its location."""
    return spark.read.format(fmt).load(location)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of ``df`` for a quick look; with ``order_by`` the same rows every time.

    Without an order Spark stops reading as soon as it has ``n`` rows.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def read_table_name(spark: SparkSession, name: str) -> DataFrame:
    """Query a catalog table by its (database-qualified) name from SQL."""
    return spark.sql(f"SELECT * FROM {name}")


# ---------------------------------------------------------------------------
# Versioned table folders.
#
# A stored table at ``location`` is a set of version folders
# ``{location}/v-<id>`` plus numbered pointer files ``{location}/_CURRENT-<n>``;
# the highest number names the live version. A write fills a new version folder completely and only
# then adds the pointer, so readers see either the old or the new table,
# never a half-written or empty one, and a stopped write leaves the previous
# table live. Old versions are kept for rollback; the library never deletes a
# table's files. A pointer may name several folders, one a line: those of rows that
# were appended or replaced apart from the rest, which stays as it is.
# ---------------------------------------------------------------------------

POINTER = "_CURRENT"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` serving ``path`` (HDFS, object stores, local) and the ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _pointers(spark: SparkSession, location: str) -> list[str]:
    fs, base = hadoop_fs(spark, location.rstrip("/"))
    if not fs.exists(base):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(base)]
    return sorted(n for n in names if n.startswith(POINTER + "-"))


def current_folders(spark: SparkSession, location: str) -> list[str]:
    """The folders that hold the live rows of the table at ``location``; none if there is no table.

    They are named by the newest pointer file. Errors while
    checking (permissions, unreachable storage) propagate: an unreadable
    location is never mistaken for a missing table.
    """
    pointers = _pointers(spark, location)
    if not pointers:
        return []
    fs, pointer = hadoop_fs(spark, f"{location.rstrip('/')}/{pointers[-1]}")
    stream = fs.open(pointer)
    try:
        names = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()
    return [f"{location.rstrip('/')}/{name}" for name in names]


def current_version(spark: SparkSession, location: str) -> str | None:
    """The live version folder of a table that is written as a whole, or None if there is no table."""
    folders = current_folders(spark, location)
    return folders[0] if folders else None


def _set_current(spark: SparkSession, location: str, *folders: str) -> None:
    """Publish ``folders`` by adding the next pointer file (written aside, then renamed)."""
    jvm = spark.sparkContext._jvm
    pointers = _pointers(spark, location)
    seq = int(pointers[-1].rsplit("-", 1)[1]) + 1 if pointers else 1
    fs, pointer = hadoop_fs(spark, f"{location.rstrip('/')}/{POINTER}-{seq:012d}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/.pending-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray("\n".join(f.removeprefix(location.rstrip("/") + "/") for f in folders).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, pointer):
        raise IOError(f"could not publish {pointer}")


def table_exists(spark: SparkSession, location: str) -> bool:
    return current_version(spark, location) is not None


def read_current(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame | None:
    """Read the live rows of the table at ``location``; None when there is none."""
    folders = current_folders(spark, location)
    if not folders:
        return None
    if len(folders) == 1:
        return spark.read.format(fmt).option("basePath", folders[0]).load(folders[0])
    # appended rows may bring columns of their own; buckets all have the same
    return spark.read.format(fmt).option("mergeSchema", str(f"/{BUCKET}=" not in folders[0])).load(folders)


def table_is_nonempty(spark: SparkSession, location: str, fmt: str = "parquet") -> bool:
    df = read_current(spark, location, fmt)
    return df is not None and not df.isEmpty()


def replace_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    table_name: str | None = None,
) -> str:
    """Write ``df`` as the new version of the table at ``location``; return its folder.

    The whole result is written before the pointer moves, so the previous
    version stays readable until the replacement is complete. Reading the
    live version while writing the next one is safe, which is what upserts
    and restarts need. ``table_name`` (``db.table``) is re-pointed in the
    catalog at the new version.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    target = f"{location.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    _set_current(spark, location, version)
    if table_name:
        register_table(spark, table_name, target, fmt, partitioned=bool(partition_by))
    return target


def append_folder(df: DataFrame, location: str, part: str, fmt: str = "parquet", **beside: DataFrame) -> None:
    """Add the rows of ``df`` to the table at ``location`` without touching those it has.

    They go into a folder ``part`` of their own version folder; the tables ``beside`` them
    become visible at the same moment, but are no rows of the table.
    """
    spark, version = df.sparkSession, f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    for name, rows in {**beside, part: df}.items():
        rows.write.mode("errorifexists").format(fmt).save(f"{version}/{name}")
    _set_current(spark, location, *current_folders(spark, location), f"{version}/{part}")


def register_folders(spark: SparkSession, table_name: str, location: str, fmt: str = "parquet") -> None:
    """Make ``table_name`` a view of the live rows of a table with several folders."""
    ensure_database(spark, table_name)
    columns = read_current(spark, location, fmt).columns
    parts = []
    for folder in current_folders(spark, location):
        own = set(spark.read.format(fmt).load(folder).columns)
        parts.append(f"SELECT {', '.join(f'`{c}`' if c in own else f'NULL AS `{c}`' for c in columns)} FROM {fmt}.`{folder}`")
    unregister(spark, table_name)
    spark.sql(f"CREATE VIEW {table_name} AS " + " UNION ALL ".join(parts))


def ensure_database(spark: SparkSession, table_name: str) -> None:
    """Create the database of ``db.table`` if missing, placed under the shared storage root."""
    if "." not in table_name:
        return
    db = table_name.split(".")[0]
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{storage_root(spark)}/catalog/{db}.db'")


def replace_tables(location: str, frames: dict[str, DataFrame], fmt: str = "parquet") -> None:
    """Write several tables into one new version at ``location`` and publish them together.

    Either all of them become live or none does, which keeps related tables
    (such as a state table and totals derived from it) consistent across a stop. Tables at
    ``location`` that ``frames`` lacks stay as they are.
    """
    spark = next(iter(frames.values())).sparkSession
    target = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    for name, df in frames.items():
        df.write.mode("errorifexists").format(fmt).save(f"{target}/{name}")
    kept = [f for f in current_folders(spark, location) if f.rsplit("/", 1)[1] not in frames]
    _set_current(spark, location, *kept, *(f"{target}/{name}" for name in frames))


def read_current_part(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """One table written by :func:`replace_tables`; None when there is none."""
    found = [f for f in current_folders(spark, location) if f.endswith(f"/{name}")]
    return spark.read.format(fmt).load(found[0]) if found else None


def unregister(spark: SparkSession, table_name: str) -> None:
    """Free the catalog name ``db.table``, whether a table or a view has it; stored rows stay."""
    if spark.catalog.tableExists(table_name):
        kind = "VIEW" if spark.catalog.getTable(table_name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {table_name}")


def register_table(spark: SparkSession, table_name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = False) -> None:
    """Point the catalog name ``db.table`` at ``path`` (an external table)."""
    ensure_database(spark, table_name)
    unregister(spark, table_name)
    spark.catalog.createTable(table_name, path=path, source=fmt)
    if partitioned:
        spark.catalog.recoverPartitions(table_name)


def write_table(df: DataFrame, spec: WriteSpec) -> None:
    """Save ``df`` at the configured location and register the configured name.

    ``overwrite`` replaces the table's contents, ``append`` adds to them.
    """
    ensure_database(df.sparkSession, spec.table_name)
    (df.write.mode(spec.mode).format(spec.format)
       .option("path", spec.location).saveAsTable(spec.table_name))


def write_partitioned(df: DataFrame, location: str, partition_col: str, fmt: str = "parquet",
                      table_name: str | None = None) -> str:
    """Replace the whole table at ``location`` with ``df``, one folder per ``partition_col`` value.

    NULL values land in the ``__HIVE_DEFAULT_PARTITION__`` folder and read back
    as NULL. Partitions the input lacks are gone from the new version.
    """
    return replace_table(df, location, partition_by=[partition_col], fmt=fmt, table_name=table_name)


# ---------------------------------------------------------------------------
# Keyed upsert (slowly changing dimension, type 1).
# ---------------------------------------------------------------------------


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key occurs twice in ``source`` (one aggregate, reads a single row back)."""
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"source has duplicate keys on {list(keys)}, e.g. {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``: matched rows are replaced whole, new keys
    inserted, target-only rows kept. Keys match by equality, so NULL keys never
    match. Applying the same source again changes nothing. The source keys
    are broadcast when their number is bounded, so the target is not shuffled.
    """
    source = source.select(*target.columns)
    source_keys = broadcast_if_bounded(source.select(*keys))
    kept = target.join(source_keys, on=list(keys), how="left_anti").select(*target.columns)
    return kept.unionByName(source)


def upsert_table(
    source: DataFrame,
    location: str,
    keys: Sequence[str],
    table_name: str | None = None,
    first_load_files: int = 5,
    bytes_per_file: int = 256 << 20,
    fmt: str = "parquet",
    validate: bool = True,
) -> str:
    """Upsert ``source`` into the table stored at ``location``, clustered on ``keys``.

    If no table exists there, or it is empty, the table is created from the
    source in at most ``first_load_files`` files. Otherwise the merged result
    is written as a new version, range-clustered on the keys. Duplicate source
    keys fail the job before anything is written.
    """
    spark = source.sparkSession
    if validate:
        check_unique_keys(source, keys)
    target = read_current(spark, location, fmt)
    if target is None or target.isEmpty():
        out = source.repartitionByRange(first_load_files, *keys).sortWithinPartitions(*keys)
    else:
        merged = upsert(target, source, keys)
        out = merged.repartitionByRange(files_for(merged, bytes_per_file), *keys).sortWithinPartitions(*keys)
    return replace_table(out, location, fmt=fmt, table_name=table_name)


# ---------------------------------------------------------------------------
# Fact tables in buckets: rows lie in folders by a hash of their key.
# ---------------------------------------------------------------------------

BUCKET = "bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row, such as ``3-of-64``."""
    return F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def stored_buckets(spark: SparkSession, location: str) -> dict[str, str]:
    """The folder of every bucket of the table at ``location``; none if it isn't stored in buckets."""
    return {f.rsplit("=", 1)[1]: f for f in current_folders(spark, location) if f"/{BUCKET}=" in f}


def replace_buckets(df: DataFrame, location: str, keys: Sequence[str], buckets: int, fmt: str = "parquet") -> None:
    """Replace the buckets that ``df`` has rows for; the files of all others stay as they are."""
    spark, version = df.sparkSession, f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    (df.withColumn(BUCKET, bucket_of(keys, buckets)).repartition(BUCKET)
       .write.mode("errorifexists").format(fmt).partitionBy(BUCKET).save(version))
    fs, base = hadoop_fs(spark, version)
    new = {n.split("=", 1)[1]: f"{version}/{n}" for st in fs.listStatus(base) if (n := st.getPath().getName()).startswith(f"{BUCKET}=")}
    if all_ := {**stored_buckets(spark, location), **new}:
        _set_current(spark, location, *all_.values())
    else:
        replace_table(df, location, fmt=fmt)  # no row yet, but a table with columns
