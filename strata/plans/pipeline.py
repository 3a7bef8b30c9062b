"""The bronze, silver and gold layer jobs and the full refresh that chains them.

* **bronze** - each source is read, aligned to its expected columns (extras
  kept by name with NULL values), given clean column names and stored,
  replacing the previous table;
* **silver** - the three bronze tables are cleansed by their rules, order dates
  parsed, the two dimensions upserted into their stored tables (clustered on
  their key), and the enriched order table written partitioned by year and
  Z-ordered on (Customer_ID, Category);
* **gold** - the sales snapshot is built from the stored enriched table and
  written partitioned by year and Z-ordered the same way;
* **KPIs** - the four profit KPIs are computed from the stored snapshot.

Every stage reads only what the previous stage stored, and every store writes
a complete new table version before publishing it (see
:mod:`strata.sources.tables`), so a failure leaves earlier tables untouched and
the next run starts from clean inputs. :func:`medallion_refresh` records each
finished step of a run; rerunning the same run id resumes at the first
unfinished step, and every step is idempotent, so a restart ends with the same
tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.config import (
    CUSTOMER_HEADERS,
    ORDER_HEADERS,
    PRODUCT_HEADERS,
    SourceSpec,
    WriteSpec,
    bronze_names,
    landed_names,
    shipped_sources,
)
from strata.operators.layout import range_boundaries, zorder
from strata.operators.schema import align_columns, clean_column_names, with_optional_columns
from strata.plans import sales
from strata.plans.reports import align_orders_like, rejected_customers
from strata.session import broadcast_if_bounded, run_folder
from strata.sources.files import FORMATS, decode_source, read_source, reader_options, source_files, source_rows, validate_names
from strata.sources.landing import unreadable
from strata.sources.tables import (
    append_folder,
    current_folders,
    current_version,
    hadoop_fs,
    read_current,
    read_parquet_table,
    read_table_name,
    register_folders,
    replace_table,
    upsert_table,
    write_partitioned,
    write_table,
    table_exists,
)
from strata.streaming.orders import upsert_latest

SILVER_CLUSTER = ["Customer_ID", "Category"]
SNAPSHOT_COLUMNS = ["Category", "Sub_Category", "Customer_ID", "Order_Year", "Total_Profit"]


# --- bronze ---------------------------------------------------------------------


def to_bronze(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Align a delivery to its expected headers, then clean the column names."""
    return clean_column_names(align_columns(df, headers, extra="null"))


def landed_to_bronze(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Bronze rows from a landed table whose columns are lower-case cleaned names."""
    aligned = align_columns(df, landed_names(headers), extra="null")
    mapping = dict(zip(landed_names(headers), bronze_names(headers)))
    return aligned.toDF(*[mapping.get(c, c) for c in aligned.columns])


FILE_KEY = ["path", "length", "modificationTime"]


def not_loaded(files: DataFrame, location: str) -> DataFrame:
    """Those of ``files`` that the appended table at ``location`` doesn't hold yet.

    A file is known by its path, length and, where the listing has it, its time.
    """
    folders = [f.removesuffix("/rows") + "/files" for f in current_folders(files.sparkSession, location) if f.endswith("/rows")]
    if not folders:
        return files
    known = [c for c in FILE_KEY if c in files.columns]
    loaded = files.sparkSession.read.parquet(*folders).select(*known).distinct()
    return files.join(broadcast_if_bounded(loaded), known, "left_anti").select(*files.columns)


def load_bronze(spark: SparkSession, spec: SourceSpec, listing: DataFrame | None = None) -> DataFrame:
    """Read, align, rename and store one source; returns the stored table.

    Files are decoded once. Those that cannot be read are listed beside the table, as
    ``<location>_rejected_files``. With write mode ``append`` only files that earlier runs
    haven't loaded are read, and their rows are added in files of their own; a
    column keeps the type it was first stored with. An unknown mode or reader option fails before anything is written.
    """
    location, fmt = spec.write.location, spec.write.format
    if spec.write.mode not in ("overwrite", "append"):
        raise ValueError(f"write mode not supported: {spec.write.mode}")
    appends, files, decoded = spec.write.mode == "append", None, None
    if spec.format in FORMATS:
        reader_options(spec)
        files = source_files(spark, spec, listing)
        files = not_loaded(files, location) if appends else files
        decoded = decode_source(spec, files)
        if appends and table_exists(spark, location) and decoded.isEmpty():
            return read_current(spark, location, fmt)
    raw = read_source(spark, spec, listing) if decoded is None else source_rows(spec, decoded)
    expected = StructType.fromDDL(", ".join(f"`{h}` {spec.types.get(h, 'string')}" for h in spec.headers))
    df = clean_column_names(align_columns(with_optional_columns(raw, spec.optional_headers), expected, extra="null"))
    bad = None if decoded is None else unreadable(decoded, FORMATS[spec.format])
    if not appends:
        if bad is not None:
            replace_table(bad, location + "_rejected_files")
        replace_table(df, location, fmt=fmt, table_name=spec.write.table_name)
        return read_current(spark, location, fmt)
    if (stored := read_current(spark, location, fmt)) is not None:
        types = {f.name: f.dataType for f in stored.schema}
        df = df.select(*(F.col(f"`{c}`").try_cast(types.get(c, t)).alias(c) for c, t in ((f.name, f.dataType) for f in df.schema)))
    record = {} if files is None else {"files": files.select(*(c for c in FILE_KEY if c in files.columns)).distinct()}
    append_folder(df, location, "rows", fmt, **record)
    if bad is not None:
        append_folder(bad, location + "_rejected_files", "rows")
    if spec.write.table_name:
        register_folders(spark, spec.write.table_name, location, fmt)
    return read_current(spark, location, fmt)


def bronze_ingest(spark: SparkSession, names: Sequence[str], sources: Mapping[str, SourceSpec],
                  listing: DataFrame | None = None) -> DataFrame:
    """Load each named source into its bronze table; report rows written per source.

    All names are validated before anything is written.
    """
    names = validate_names(names, sources)
    counts = []
    for n in names:
        stored = load_bronze(spark, sources[n], listing)
        counts.append((n, stored.count()))
    return spark.createDataFrame(counts, "source string, rows_written bigint")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "landing_files")


def _bronze_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    sources = shipped_sources("raw", run_folder(spark, "bronze"))
    return load_bronze(spark, sources[name], _landing(spark, data_dir))


def bronze_load_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_job(spark, data_dir, "Products")


def bronze_load_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_job(spark, data_dir, "Orders")


def bronze_load_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_job(spark, data_dir, "Customer")


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = shipped_sources("raw", run_folder(spark, "bronze"))
    return bronze_ingest(spark, ["Products", "Orders", "Customer"], sources, _landing(spark, data_dir))


# --- silver and gold ------------------------------------------------------------------


@dataclass(frozen=True)
class Layout:
    """Locations of the stored layer tables under one root folder."""

    root: str

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"


def silver_build(bronze: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Cleanse, upsert the dimensions, write the enriched order table; returns it as stored."""
    customers = sales.cleanse_customers(bronze["customer"]).persist(StorageLevel.MEMORY_AND_DISK)
    products = sales.cleanse_products(bronze["products"]).persist(StorageLevel.MEMORY_AND_DISK)
    orders = sales.cleanse_orders(bronze["orders"])
    used = [customers, products]
    try:
        # cleansing deduplicated both on their key, so no duplicate-key pass is needed
        upsert_table(customers, layout.silver("customer"), ["Customer_ID"], validate=False)
        upsert_table(products, layout.silver("products"), ["Product_ID"], validate=False)
        # kept while it is written, as clustering reads the rows twice: for the files' ranges and to deal them out
        enriched = sales.enrich_orders(orders, customers, products).persist(StorageLevel.MEMORY_AND_DISK)
        used.append(enriched)
        # cut points from the cached dimensions, which takes no further pass over the enriched rows
        bounds = {"Customer_ID": range_boundaries(customers, "Customer_ID"),
                  "Category": range_boundaries(products, "Category")}
        clustered = zorder(enriched, SILVER_CLUSTER, partition_by=["Order_year"], boundaries=bounds)
        write_partitioned(clustered, layout.silver("enriched_table"), "Order_year")
    finally:
        for frame in used:
            frame.unpersist()
    return read_current(orders.sparkSession, layout.silver("enriched_table")).select(*sales.ENRICHED_COLUMNS)


def gold_build(enriched: DataFrame, layout: Layout) -> DataFrame:
    """Write the sales snapshot partitioned by year and clustered; returns it as stored."""
    # kept while it is written, as clustering reads the rows twice
    snapshot = sales.sales_snapshot(enriched).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # cut points from a two-column scan of the stored enriched table, not from the aggregate
        bounds = {c: range_boundaries(enriched, c) for c in SILVER_CLUSTER}
        clustered = zorder(snapshot, SILVER_CLUSTER, partition_by=["Order_Year"], boundaries=bounds)
        write_partitioned(clustered, layout.gold("sales_snapshot"), "Order_Year")
    finally:
        snapshot.unpersist()
    return read_current(enriched.sparkSession, layout.gold("sales_snapshot")).select(*SNAPSHOT_COLUMNS)


def _stored_bronze(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {n: read_current(spark, layout.bronze(n)) for n in ("customer", "products", "orders")}


def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = Layout(run_folder(spark, "layers"))
    bronze_from_landed(spark, data_dir, layout)
    return silver_build(_stored_bronze(spark, layout), layout)


def gold_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = Layout(run_folder(spark, "layers"))
    bronze_from_landed(spark, data_dir, layout)
    silver_build(_stored_bronze(spark, layout), layout)
    return gold_build(read_current(spark, layout.silver("enriched_table")), layout)


RAW_TABLES = {"customer": ("raw_customers", CUSTOMER_HEADERS), "products": ("raw_products", PRODUCT_HEADERS),
              "orders": ("raw_orders", ORDER_HEADERS)}


def bronze_from_landed(spark: SparkSession, data_dir: str, layout: Layout) -> None:
    """Store the three landed raw tables as bronze (aligned, bronze names)."""
    for name, (table, headers) in RAW_TABLES.items():
        df = landed_to_bronze(read_parquet_table(spark, data_dir, table), headers)
        replace_table(df, layout.bronze(name))


# --- full refresh with restart -------------------------------------------------------


class StopRequested(RuntimeError):
    """Raised by :func:`medallion_refresh` when asked to stop after a step."""


STEPS = ["bronze", "silver", "gold", "kpi"]


def _marker(layout: Layout, run_id: str, step: str) -> str:
    return f"{layout.root}/_runs/{run_id}/{step}.done"


def _done(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_fs(spark, path)
    fs.create(p, True).close()


def medallion_refresh(spark: SparkSession, data_dir: str, layout: Layout, run_id: str,
                      stop_after: str | None = None) -> DataFrame:
    """Run bronze, silver, gold and the KPIs; return the stored yearly KPI.

    Finished steps of ``run_id`` are skipped, so calling again with the same
    id resumes a stopped run. ``stop_after`` stops the run after that step
    (used to exercise restarts).
    """
    for step in STEPS:
        marker = _marker(layout, run_id, step)
        if _done(spark, marker):
            continue
        if step == "bronze":
            bronze_from_landed(spark, data_dir, layout)
        elif step == "silver":
            silver_build(_stored_bronze(spark, layout), layout)
        elif step == "gold":
            gold_build(read_current(spark, layout.silver("enriched_table")), layout)
        else:
            snapshot = read_current(spark, layout.gold("sales_snapshot"))
            replace_table(sales.kpi_report(snapshot), layout.gold("kpi_report"))
            replace_table(sales.profit_by_year(snapshot), layout.gold("kpi_profit_by_year"))
        _mark(spark, marker)
        if stop_after == step:
            raise StopRequested(step)
    return read_current(spark, layout.gold("kpi_profit_by_year"))


def medallion_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = Layout(run_folder(spark, "layers"))
    return medallion_refresh(spark, data_dir, layout, run_id="full-refresh")


def refresh_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full refresh stopped after every step in turn and resumed; returns the stored snapshot."""
    layout = Layout(run_folder(spark, "layers"))
    for step in STEPS[:-1]:
        try:
            medallion_refresh(spark, data_dir, layout, run_id="restarted", stop_after=step)
        except StopRequested:
            pass
    medallion_refresh(spark, data_dir, layout, run_id="restarted")
    return read_current(spark, layout.gold("sales_snapshot")).select(*SNAPSHOT_COLUMNS)


# --- dimensions --------------------------------------------------------------------


def _cleansed_customers(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return sales.cleanse_customers(sales.bronze_customers(spark, data_dir, table))


def _cleansed_products(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return sales.cleanse_products(sales.bronze_products(spark, data_dir, table))


def dimension_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the customer dimension from the master sheet, then the update sheet upserted."""
    location = run_folder(spark, "silver-customer")
    upsert_table(_cleansed_customers(spark, data_dir, "raw_customers"), location, ["Customer_ID"])
    upsert_table(_cleansed_customers(spark, data_dir, "raw_customer_updates"), location, ["Customer_ID"])
    return read_current(spark, location)


def upsert_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_upsert_job(spark, data_dir)


def upsert_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "silver-products")
    upsert_table(_cleansed_products(spark, data_dir, "raw_products"), location, ["Product_ID"])
    upsert_table(_cleansed_products(spark, data_dir, "raw_product_updates"), location, ["Product_ID"])
    return read_current(spark, location)


def upsert_first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "silver-products")
    upsert_table(_cleansed_products(spark, data_dir, "raw_products"), location, ["Product_ID"])
    return read_current(spark, location)


def upsert_changes(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count keys an upsert inserts, updates, leaves unchanged, or keeps only in the target."""
    values = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in values], F.lit(True).alias("in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in values], F.lit(True).alias("in_s"))
    j = t.join(s, on=list(keys), how="full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    change = (F.when(F.col("in_t").isNull(), "inserted").when(F.col("in_s").isNull(), "kept")
              .when(same, "unchanged").otherwise("updated"))
    return j.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("keys"))


def upsert_change_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _cleansed_customers(spark, data_dir, "raw_customers")
    source = _cleansed_customers(spark, data_dir, "raw_customer_updates")
    return upsert_changes(target, source, ["Customer_ID"])


def quarantine_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer rows cleansing drops, with reasons, beside the silver customer table."""
    layout = Layout(run_folder(spark, "layers"))
    bronze = sales.bronze_customers(spark, data_dir)
    upsert_table(sales.cleanse_customers(bronze), layout.silver("customer"), ["Customer_ID"])
    replace_table(rejected_customers(bronze), layout.silver("customer_quarantine"))
    return read_current(spark, layout.silver("customer_quarantine"))


# --- stored-table jobs ---------------------------------------------------------------


def write_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the product delivery at a location under a database-qualified name; read it back by name."""
    folder = run_folder(spark, "write-table")
    name = f"strata_bronze.products_{folder.rsplit('-', 1)[1]}"
    spec = WriteSpec(table_name=name, location=f"{folder}/products", mode="overwrite", format="parquet")
    raw = read_parquet_table(spark, data_dir, "raw_products")
    write_table(raw, spec)
    write_table(raw, spec)
    return spark.table(name)


def write_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "enriched")
    write_partitioned(sales.enriched_job(spark, data_dir), location, "Order_year")
    return read_current(spark, location).select(*sales.ENRICHED_COLUMNS)


def scan_table_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "raw-orders")
    replace_table(read_parquet_table(spark, data_dir, "raw_orders"), location)
    return read_current(spark, location)


def scan_table_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "raw-customers")
    name = f"strata_landing.raw_customers_{folder.rsplit('-', 1)[1]}"
    replace_table(read_parquet_table(spark, data_dir, "raw_customers"), folder, table_name=name)
    return read_table_name(spark, name.upper())


def zorder_compact(spark: SparkSession, location: str, cols: Sequence[str] = SILVER_CLUSTER,
                   partition_col: str = "Order_year") -> DataFrame:
    """Rewrite the stored table at ``location`` clustered on ``cols``, keeping its partitions."""
    current = read_current(spark, location)
    columns = current.columns
    write_partitioned(zorder(current, cols, partition_by=[partition_col]), location, partition_col)
    return read_current(spark, location).select(*columns)


def zorder_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "enriched")
    write_partitioned(sales.enriched_job(spark, data_dir), location, "Order_year")
    return zorder_compact(spark, location)


def rebuild_year_partitions(new_rows: DataFrame, location: str, partition_col: str = "Order_year") -> None:
    """Replace only the partitions whose values occur in ``new_rows``; others stay as they are.

    Uses Spark's dynamic partition overwrite on the live table version.
    """
    spark = new_rows.sparkSession
    target = current_version(spark, location)
    if target is None:
        write_partitioned(new_rows, location, partition_col)
        return
    (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))


def rebuild_year_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "enriched")
    orders, customers, products = sales.cleansed_inputs(spark, data_dir)
    customers = customers.persist(StorageLevel.MEMORY_AND_DISK)
    products = products.persist(StorageLevel.MEMORY_AND_DISK)
    write_partitioned(sales.enrich_orders(orders, customers, products), location, "Order_year")
    regular = read_parquet_table(spark, data_dir, "raw_orders")
    drift = read_parquet_table(spark, data_dir, "raw_orders_drift")
    aligned = align_orders_like(drift, regular.schema)
    new = sales.enrich_orders(sales.cleanse_orders(aligned), customers, products)
    rebuild_year_partitions(new, location)
    customers.unpersist()
    products.unpersist()
    return read_current(spark, location).select(*sales.ENRICHED_COLUMNS)


def latest_line_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state order lines: each row_id's latest delivery wins; reapplying one is a no-op.

    The deliveries are applied in landing order as upserts into a stored
    fact table: first every file landed before the last landing day, then
    the rest, then the last day again.
    """
    raw = read_parquet_table(spark, data_dir, "raw_orders")
    location = run_folder(spark, "current-lines")
    last_day = raw.agg(F.max(F.to_date("landed_at")).alias("d")).first()["d"]
    early = raw.filter(F.to_date("landed_at") < F.lit(last_day))
    late = raw.filter(F.to_date("landed_at") >= F.lit(last_day))
    upsert_latest(spark, early, location)
    upsert_latest(spark, late, location)
    return upsert_latest(spark, late, location)
