"""Readers for raw landed files.

Every file is decoded once, by one executor task that reads it part by part, into records of
(header names, text values) and one row that says whether the file could be read. These
are stored; column names, types, rows and the list of unreadable files all come from there.

Files come as a listing with the columns of Spark's ``binaryFile`` source (``path``,
``length``, ``content``), or from a folder (:func:`folder_files`), where CSV and JSON files
may have any size. No file content passes through the Spark driver, only column names and
types.

* **JSON** files hold one document: an array of objects, or one object. Anything after it,
  such as the further lines of a JSON Lines file, makes the file unreadable.
* **CSV** files have a header row by default, and fields that may hold separators and line ends.
* **XLSX** workbooks are zipped XML; one sheet is read.

A file that can't be read gives no rows and is reported. In headers, a name that is
empty becomes ``_c`` and its position, a repeated one takes its position as suffix.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import broadcast_if_bounded, run_folder

RECORD_SCHEMA = "path string, length long, record long, names array<string>, values array<string>, error string"
_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("length", pa.int64()), ("record", pa.int64()),
    ("names", pa.list_(pa.string())), ("values", pa.list_(pa.string())), ("error", pa.string()),
])


def landed(files: DataFrame, suffix: str) -> DataFrame:
    """Files of the listing whose path ends in ``suffix`` (case-insensitive)."""
    return files.filter(F.lower(F.col("path")).endswith(suffix.lower()))


def folder_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The files of a folder and its subfolders whose names end in ``.kind``.

    CSV and JSON files come in many small parts, so that they may be larger than one value can be.
    Spark leaves out files without a single byte.
    """
    found = {"pathGlobFilter": f"*.{kind}", "recursiveFileLookup": "true"}
    meta = [F.col(f"_metadata.{old}").alias(new) for old, new in (
        ("file_path", "path"), ("file_modification_time", "modificationTime"), ("file_size", "length"))]
    if kind == "xlsx":
        return spark.read.format("binaryFile").options(**found).load(folder).select(*meta, "content")
    end = "}" if kind == "json" else "\n"
    return spark.read.options(lineSep=end, **found).text(folder).select(
        *meta, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.concat(F.col("value").cast("binary"), F.lit(end).cast("binary")).alias("part"))


# ---------------------------------------------------------------------------
# Per-file decoders (run on executors).
# ---------------------------------------------------------------------------


class FileParts(io.RawIOBase):
    """A file of ``length`` bytes as a stream over its parts."""

    def __init__(self, parts: Iterator[bytes], length: int) -> None:
        self.parts, self.left, self.part = parts, length, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.part:
            part = next(self.parts, None)
            if part is None or not self.left:
                return 0
            self.part = memoryview(part)[: self.left]
            self.left -= len(self.part)
        size = min(len(buffer), len(self.part))
        buffer[:size], self.part = self.part[:size], self.part[size:]
        return size


def unique_names(header: Sequence[str | None]) -> list[str]:
    """Header names without empty and repeated ones."""
    names: list[str] = []
    for i, name in enumerate(header):
        name = name or f"_c{i}"
        while name in names:
            name = f"{name}{i}"
        names.append(name)
    return names


def _csv_records(file: io.BufferedReader, options: Mapping[str, str]) -> Iterator[tuple[list[str], list[str | None] | None]]:
    quote = options.get("quote", '"')
    escape = options.get("escape", quote)
    encoding = options.get("encoding", options.get("charset", "utf-8")).lower()
    text = io.TextIOWrapper(file, "utf-8-sig" if encoding in ("utf-8", "utf8") else encoding, newline="")
    csv.field_size_limit((1 << 31) - 1)  # a field may be as long as its file
    rows = filter(None, csv.reader(
        text, delimiter=options.get("sep", options.get("delimiter", ",")), quotechar=quote,
        doublequote=escape == quote, escapechar=None if escape == quote else escape, strict=True))
    names: list[str] = []
    if header := options.get("header", "true").lower() == "true":
        names = unique_names(next(rows, []))
        yield names, None
    for row in rows:
        if not header and len(row) > len(names):
            names = [f"_c{i}" for i in range(len(row))]
        yield names, [x or None for x in row[: len(names)]] + [None] * (len(names) - len(row))


_BLANK = re.compile(r"[ \t\r\n]*")


class JsonText:
    """Reads a JSON document object by object; it holds no more text than the longest object needs."""

    def __init__(self, text: io.TextIOBase) -> None:
        self.text, self.held, self.at = text, "", 0
        self.decoder = json.JSONDecoder(parse_float=str, parse_int=str)

    def more(self) -> bool:
        new = self.text.read(max(1 << 20, len(self.held) - self.at))
        self.held, self.at = self.held[self.at :] + new, 0
        return bool(new)

    def sign(self) -> str:
        """The next character that is not blank, "" at the end."""
        while (at := _BLANK.match(self.held, self.at).end()) == len(self.held):
            self.at = at
            if not self.more():
                return ""
        self.at = at
        return self.held[at]

    def object(self) -> dict:
        if self.sign() != "{":
            raise ValueError("expected an object")
        while True:
            try:
                found, end = self.decoder.raw_decode(self.held, self.at)
                break
            except json.JSONDecodeError as e:
                # the object may go on in text not read yet
                cut = e.pos > len(self.held) - 10 or e.msg.startswith("Unterminated string")
                if not cut or not self.more():
                    raise
        if any(isinstance(v, (dict, list)) for v in found.values()):
            inner = json.loads(self.held[self.at : end])
            found = {k: json.dumps(inner[k], ensure_ascii=False, separators=(",", ":")) if isinstance(v, (dict, list)) else v
                     for k, v in found.items()}
        self.at = end
        return found

    def objects(self) -> Iterator[dict]:
        """All objects of the one document that the text must be."""
        if self.sign() == "[":
            self.at += 1
            while (sign := self.sign()) != "]":
                yield self.object()
                if (sign := self.sign()) == ",":
                    self.at += 1
                    if self.sign() == "]":
                        raise ValueError("expected an object after the comma")
                elif sign != "]":
                    raise ValueError("the array doesn't end")
            self.at += 1
        else:
            yield self.object()
        if self.sign():
            raise ValueError("text after the document")


def _json_records(file: io.BufferedReader) -> Iterator[tuple[list[str], list[str | None]]]:
    for found in JsonText(io.TextIOWrapper(file, "utf-8-sig", newline="")).objects():
        yield list(found), [str(v).lower() if isinstance(v, bool) else v for v in found.values()]


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e15:
        return str(int(f))
    return v


def _xlsx_records(content: bytes, sheet: str, header: bool = True) -> Iterator[tuple[list[str], list[str | None] | None]]:
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except Exception as e:  # any damage to the package makes the file unreadable
        raise ValueError(f"not a workbook package: {e}") from e
    targets = {r.get("Id"): r.get("Target") for r in rels}
    rid = None
    for s in wb.findall("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(_REL)
    if rid is None:
        raise ValueError(f"no sheet named {sheet!r}")
    target = targets[rid].lstrip("/")
    part = target if target.startswith("xl/") else posixpath.normpath(posixpath.join("xl", target))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    rows: list[list[str | None]] = []
    for row in ET.fromstring(zf.read(part)).iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                val = "".join(t.text or "" for t in is_.iter(f"{{{_NS['m']}}}t")) if is_ is not None else None
            elif kind == "s":
                val = shared[int(v.text)] if v is not None else None
            elif kind in ("str", "e"):
                val = v.text if v is not None else None
            elif kind == "b":
                val = ("TRUE" if v.text == "1" else "FALSE") if v is not None else None
            else:
                val = _number_text(v.text) if v is not None and v.text is not None else None
            cells[idx] = val
        if not any(x not in (None, "") for x in cells.values()):
            continue
        width = max(cells) + 1
        rows.append([cells.get(i) for i in range(width)])
    names = unique_names(rows.pop(0) if header and rows else [None] * max(map(len, rows), default=0))
    yield names, None
    for r in rows:
        yield names, r[: len(names)] + [None] * (len(names) - len(r))


def _decode(kind: str, sheet: str | None, options: Mapping[str, str]):
    def records(file: io.BufferedReader) -> Iterator[tuple[list[str], list[str | None] | None]]:
        if kind == "csv":
            return _csv_records(file, options)
        if kind == "json":
            return _json_records(file)
        return _xlsx_records(file.read(), sheet, options.get("header", "true").lower() == "true")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "length", "part")), strict=True))
        for (path, length), own in groupby(parts, key=lambda r: r[:2]):
            number, names, error = 0, [], None
            try:
                for names, values in records(io.BufferedReader(FileParts((r[2] for r in own), length), 1 << 20)):
                    if values is not None:
                        yield path, length, number, names, values, None
                        number += 1
            except (ValueError, csv.Error, RecursionError, SyntaxError, KeyError) as e:  # SyntaxError: damaged XML in a workbook
                error = str(e)
            yield path, length, -1, names, None, error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in decoded(batches):
            rows.append(row)
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW_SCHEMA.types)], schema=_ARROW_SCHEMA)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW_SCHEMA.types)], schema=_ARROW_SCHEMA)

    return run


def decode_files(files: DataFrame, kind: str, sheet: str | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Decode CSV, JSON or XLSX files into one row per record plus one status row per file.

    Status rows have ``record = -1``, the file's last header in ``names`` and an ``error``
    when the file cannot be read; then its records don't count either (see :func:`readable`).
    """
    # Ship this module's code with the task, so executors need not have the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if "content" in files.columns:
        parts = files.select("path", F.octet_length("content").cast("long").alias("length"), F.col("content").alias("part"))
    else:
        parts = (files.select("path", "length", "block", "place", "part").repartition("path")
                 .sortWithinPartitions("path", "block", "place"))
    return parts.select("path", "length", "part").mapInArrow(_decode(kind, sheet, dict(options or {})), RECORD_SCHEMA)


def decode_once(files: DataFrame, kind: str, sheet: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """:func:`decode_files`, stored, so that columns, rows and faults come from one pass over the files."""
    spark, folder = files.sparkSession, run_folder(files.sparkSession, "decoded")
    decode_files(files, kind, sheet, options).write.parquet(folder)
    return spark.read.schema(RECORD_SCHEMA).parquet(folder)


def unreadable(decoded: DataFrame, kind: str) -> DataFrame:
    """(path, format, length) of the files that couldn't be read."""
    return decoded.filter("record = -1 AND error IS NOT NULL").select("path", F.lit(kind).alias("format"), "length")


def readable(decoded: DataFrame) -> DataFrame:
    """What was decoded from files that are readable to their end."""
    bad = broadcast_if_bounded(decoded.filter("record = -1 AND error IS NOT NULL").select("path"))
    return decoded.join(bad, "path", "left_anti")


_TEXT_TYPES = ("int", "bigint", "double", "boolean")
#: JSON numbers are never narrower than these, and its fields have no order of their own.
_JSON_TYPES = _TEXT_TYPES[1:]


def _columns_and_types(records: DataFrame, infer_types: bool, candidates: Sequence[str] = _TEXT_TYPES) -> list[tuple[str, str]]:
    """Header names in first-seen order (by file path, then position) with their types.

    One aggregate over every (name, value) pair finds both: where each name
    is first seen, and for each candidate type how many non-NULL values fail
    to cast to it. A column takes the narrowest type that holds every value
    (int, bigint, double, boolean), else text. Only one row per distinct
    column name reaches the Spark driver.
    """
    cells = records.select("path", "record", F.posexplode("names").alias("pos", "name"),
                           F.col("values").alias("vals"))
    cells = cells.select("path", "record", "pos", "name",
                         F.when(F.col("record") >= 0, F.col("vals")[F.col("pos")]).alias("v"))
    nn = F.col("v").isNotNull()
    aggs = [F.min(F.struct("path", "pos")).alias("at"), F.sum(F.when(nn, 1).otherwise(0)).alias("n")]
    for t in candidates:
        aggs.append(F.sum(F.when(nn & F.col("v").try_cast(t).isNull(), 1).otherwise(0)).alias(t))
    rows = cells.groupBy("name").agg(*aggs).orderBy("at").collect()
    out = []
    for r in rows:
        t = "string"
        if infer_types and r["n"]:
            t = next((c for c in candidates if r[c] == 0), "string")
        out.append((r["name"], t))
    return out


def records_frame(decoded: DataFrame, infer_types: bool = True, types: Mapping[str, str] | None = None,
                  json_fields: bool = False) -> DataFrame:
    """Turn decoded files into a table: one column per header name seen.

    A file lacking a column gives NULL for its records. Columns are in first-seen order,
    those of JSON files (``json_fields``) by name. With ``infer_types`` text is cast to the narrowest type
    that holds every value of the column, else all columns stay text; ``types``
    declares columns whose type must not depend on the data.
    """
    decoded = readable(decoded)
    columns = _columns_and_types(decoded, infer_types, _JSON_TYPES if json_fields else _TEXT_TYPES)
    m = F.map_from_arrays("names", "values")
    cols = []
    for n, t in sorted(columns) if json_fields else columns:
        t = (types or {}).get(n, t)
        v = m.getItem(n)
        cols.append((v if t == "string" else v.try_cast(t)).alias(n))
    return decoded.filter(F.col("record") >= 0).select(*cols)


# ---------------------------------------------------------------------------
# Public readers.
# ---------------------------------------------------------------------------


def read_landed_csv(files: DataFrame, infer_types: bool = True, types: Mapping[str, str] | None = None,
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """All records of the CSV files in ``files``.

    ``options`` are ``sep``, ``header``, ``quote``, ``escape`` and ``encoding`` as for Spark's CSV
    reader; by default files have a header row and double embedded quotes. Records
    with only empty fields are kept; a malformed file gives no rows (see :func:`corrupt_files`).
    """
    return records_frame(decode_once(landed(files, ".csv"), "csv", options=options), infer_types, types)


def read_landed_excel(files: DataFrame, sheet: str = "Worksheet", infer_types: bool = False,
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """All data rows of sheet ``sheet`` of the XLSX workbooks in ``files``, as text.

    Numeric cells give their number without a trailing ``.0``; missing cells
    give NULL. Workbooks without the sheet give no rows (see :func:`corrupt_files`).
    """
    return records_frame(decode_once(landed(files, ".xlsx"), "xlsx", sheet, options), infer_types)


def read_landed_json(files: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """All objects of the JSON files in ``files``, one row each.

    ``types`` declares columns whose type must not depend on which files arrived; others
    take the narrowest type that holds all their values. Text columns keep numbers as
    written (``0.0``, ``20%``). Files that are not one valid JSON document give no rows; a field absent
    from an object is NULL.
    """
    return records_frame(decode_once(landed(files, ".json"), "json"), True, types, json_fields=True)


def corrupt_files(files: DataFrame, sheet: str = "Worksheet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Landed files that cannot be parsed in the format their suffix names.

    The readers' own decoders decide: ``.json`` must be one document of objects, ``.csv``
    well quoted text in its encoding, ``.xlsx`` a workbook package containing ``sheet``.
    ``options`` are those of the CSV reader. Returns (path, format, length).
    """
    found = [unreadable(decode_files(landed(files, f".{kind}"), kind, sheet, options if kind == "csv" else None), kind)
             for kind in ("json", "csv", "xlsx")]
    return found[0].unionByName(found[1]).unionByName(found[2])
