"""Config-driven reads of raw sources.

A :class:`~strata.config.SourceSpec` names a reader format, a location and
reader options. CSV, JSON and Excel deliveries are read as binary files and
parsed per file on the executors (see :mod:`strata.sources.landing`); any other
format goes through ``spark.read``. ``listing`` lets the same specs select files from an existing
binary file listing (``path``, ``modificationTime``, ``length``, ``content``)
instead of a folder, matching each spec's location as a path prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import SourceSpec
from strata.sources.landing import decode_once, folder_files, records_frame

#: Formats that are decoded file by file, by the names that configurations use for them.
FORMATS = {"csv": "csv", "json": "json", "xlsx": "xlsx", "excel": "xlsx", "com.crealytics.spark.excel": "xlsx"}
#: Reader options that are obeyed; any other fails. Case doesn't matter. Files are always read whole, so multiLine changes nothing.
OPTIONS = {
    "csv": ["sep", "delimiter", "header", "quote", "escape", "encoding", "charset", "inferSchema", "multiLine"],
    "json": ["multiLine", "inferSchema"],
    "xlsx": ["header", "dataAddress", "inferSchema"],
}


def reader_options(spec: SourceSpec) -> dict[str, str]:
    """The options of a source under their usual names; an unknown one is an error."""
    kind = FORMATS[spec.format]
    known = {o.lower(): o for o in OPTIONS[kind]}
    if unknown := sorted(o for o in spec.options if o.lower() not in known):
        raise ValueError(f"options not supported for {kind} files: {unknown}")
    return {known[o.lower()]: v for o, v in spec.options.items()}


def source_files(spark: SparkSession, spec: SourceSpec, listing: DataFrame | None = None) -> DataFrame:
    """The landed files of ``spec``, from its folder or the ``listing``."""
    kind = FORMATS[spec.format]
    if listing is None:
        return folder_files(spark, spec.path, kind)
    prefix = spec.path.rstrip("/") + "/"
    return listing.filter(F.col("path").startswith(prefix) & F.lower(F.col("path")).endswith(f".{kind}"))


def decode_source(spec: SourceSpec, files: DataFrame) -> DataFrame:
    """The source's files, decoded as its options say and stored (see :mod:`strata.sources.landing`)."""
    options = reader_options(spec)
    sheet = options.get("dataAddress", "Worksheet").split("!")[0].strip("'")
    return decode_once(files, FORMATS[spec.format], sheet, options)


def source_rows(spec: SourceSpec, decoded: DataFrame) -> DataFrame:
    """The rows of decoded files. Workbook cells stay text, CSV fields unless ``inferSchema`` is set."""
    kind = FORMATS[spec.format]
    infer = kind == "json" or kind == "csv" and reader_options(spec).get("inferSchema", "false").lower() == "true"
    return records_frame(decoded, infer, spec.types, json_fields=kind == "json")


def read_source(spark: SparkSession, spec: SourceSpec, listing: DataFrame | None = None) -> DataFrame:
    """Read one configured source with its format and options.

    CSV, JSON and Excel files are decoded file by file (the source folder, or
    ``listing``): headers are matched per file, so a delivery whose files order or drop
    columns differently still lines up, and a file that is not valid gives no rows
    instead of a corrupt record. Other formats go straight to ``spark.read``.
    """
    if spec.format not in FORMATS:
        return spark.read.format(spec.format).options(**dict(spec.options)).load(spec.path)
    reader_options(spec)
    return source_rows(spec, decode_source(spec, source_files(spark, spec, listing)))


def validate_names(names: Iterable[str], sources: Mapping[str, SourceSpec]) -> list[str]:
    """The names, checked against the configuration; an unknown name is an error."""
    names = list(names)
    unknown = [n for n in names if n not in sources]
    if unknown:
        raise ValueError(f"sources not configured: {unknown}; known: {sorted(sources)}")
    return names


def read_sources(spark: SparkSession, names: Iterable[str], sources: Mapping[str, SourceSpec],
                 listing: DataFrame | None = None) -> dict[str, DataFrame]:
    """Read several configured sources by name."""
    return {n: read_source(spark, sources[n], listing) for n in validate_names(names, sources)}
