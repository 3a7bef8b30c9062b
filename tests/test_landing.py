import io
import json
import zipfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strata.config import SourceSpec, WriteSpec
from strata.plans.pipeline import load_bronze
from strata.sources.files import read_source
from strata.session import run_folder
from strata.sources.landing import corrupt_files, folder_files, read_landed_csv, read_landed_excel, read_landed_json
from strata.sources.tables import read_current

LISTING = "path string, modificationTime timestamp, length long, content binary"


def _files(spark, items):
    import datetime as dt
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, LISTING)


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook with inline strings and numeric cells (made up for the test)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        sheet_xml, rels = [], []
        for i, name in enumerate(sheets, start=1):
            sheet_xml.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>')
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>{"".join(sheet_xml)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(rels) + "</Relationships>")
        for i, rows in enumerate(sheets.values(), start=1):
            out = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                out.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet {ns}><sheetData>{"".join(out)}</sheetData></worksheet>')
    return buf.getvalue()


def test_csv_quotes_newlines_and_drifting_headers(spark):
    a = b'Product ID,Category,Price per product\nP1,"Chairs, ""24"" tall",1.5\nP2,"multi\nline",\n'
    b = b'Price per product,Product ID,Supplier Code\n2,P3,S9\n'
    df = read_landed_csv(_files(spark, [("raw/product/a.csv", a), ("raw/product/b.csv", b)]))
    assert df.columns == ["Product ID", "Category", "Price per product", "Supplier Code"]
    assert dict(df.dtypes)["Price per product"] == "double"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("P1", 'Chairs, "24" tall', 1.5, None), ("P2", "multi\nline", None, None), ("P3", None, 2.0, "S9")]


def test_json_types_and_text_as_written(spark):
    a = b'[{"Order ID": "O1", "Discount": 0.0, "Quantity": 2, "Price": 3}, {"Order ID": "O2", "Discount": "20%"}]'
    bad = b'[{"Order ID": "O3", '
    df = read_landed_json(_files(spark, [("raw/order/a.json", a), ("raw/order/b.json", bad)]))
    assert dict(df.dtypes) == {"Discount": "string", "Order ID": "string", "Price": "bigint", "Quantity": "bigint"}
    assert sorted(tuple(r) for r in df.collect()) == [("0.0", "O1", 3, 2), ("20%", "O2", None, None)]


def test_excel_worksheet_sheet_only(spark):
    wb = _xlsx({"Notes": [["ignore me"]],
                "Worksheet": [["Customer ID", "Postal Code", "City"], ["C1", 2134, "Paris"], ["C2", None, "Oslo"],
                              [None, None, None], ["C3", 12.5, None]]})
    df = read_landed_excel(_files(spark, [("raw/customer/a.xlsx", wb)]))
    assert df.columns == ["Customer ID", "Postal Code", "City"]
    assert sorted(tuple(r) for r in df.collect()) == [("C1", "2134", "Paris"), ("C2", None, "Oslo"), ("C3", "12.5", None)]


def test_corrupt_files(spark):
    # truncated, unbalanced, non-UTF-8 and non-workbook contents are made up for the test
    files = _files(spark, [
        ("raw/order/ok.json", b"[]"), ("raw/order/bad.json", b"[{"),
        ("raw/product/ok.csv", b'a,b\n1,"x"\n'), ("raw/product/bad.csv", b'a,b\n1,"x\n'),
        ("raw/product/latin.csv", b"a\n\xe9\n"),
        ("raw/customer/ok.xlsx", _xlsx({"Worksheet": [["a"], ["b"]]})),
        ("raw/customer/nosheet.xlsx", _xlsx({"Other": [["a"]]})), ("raw/customer/junk.xlsx", b"not a zip"),
    ])
    got = sorted((r.path, r.format) for r in corrupt_files(files).collect())
    assert got == [("raw/customer/junk.xlsx", "xlsx"), ("raw/customer/nosheet.xlsx", "xlsx"),
                   ("raw/order/bad.json", "json"), ("raw/product/bad.csv", "csv"), ("raw/product/latin.csv", "csv")]


def test_bronze_products_schema_is_stable(spark):
    from strata.config import PRODUCT_HEADERS, PRODUCT_OPTIONAL_HEADERS
    from strata.operators.schema import with_optional_columns
    from strata.plans.pipeline import to_bronze

    plain = b"Product ID,Category\nP1,Chairs\n"
    with_code = b"Product ID,Supplier Code,State\nP2,S9,Ohio\n"
    for files in ([("raw/product/a.csv", plain)], [("raw/product/a.csv", plain), ("raw/product/b.csv", with_code)]):
        df = to_bronze(with_optional_columns(read_landed_csv(_files(spark, files)), PRODUCT_OPTIONAL_HEADERS),
                       PRODUCT_HEADERS)
        assert df.columns == ["Product_ID", "Category", "Sub_Category", "Product_Name", "State",
                              "Price_per_product", "Supplier_Code"]
        assert all(r.Supplier_Code is None for r in df.collect())


def test_json_text_columns_keep_text_at_any_scale(spark):
    a = b'[{"Order ID": "O1", "Discount": 0.0}, {"Order ID": "O2", "Discount": 0.25}]'
    df = read_landed_json(_files(spark, [("raw/order/a.json", a)]), {"Discount": "string"})
    assert dict(df.dtypes)["Discount"] == "string"
    assert sorted(r.Discount for r in df.collect()) == ["0.0", "0.25"]


def test_csv_options_long_fields_and_empty_records(spark):
    text = "Product ID;Price per product\n'a;''b''';3\n;\nç;4\n" + "x" * 200_000 + ";5\n"
    files = _files(spark, [("p/a.csv", text.encode("latin-1"))])
    df = read_landed_csv(files, types={"Price per product": "double"},
                         options={"sep": ";", "quote": "'", "escape": "'", "encoding": "ISO-8859-1"})
    assert dict(df.dtypes)["Price per product"] == "double"
    assert {tuple(r) for r in df.collect()} == {("a;'b'", 3.0), (None, None), ("ç", 4.0), ("x" * 200_000, 5.0)}


def test_malformed_csv_is_reported_and_the_rest_is_read(spark):
    files = _files(spark, [("p/a.csv", b'A,B\n"x"y,1\n'), ("p/b.csv", b"A,B\nz,2\n")])
    assert [r.path for r in corrupt_files(files).collect()] == ["p/a.csv"]
    assert [tuple(r) for r in read_landed_csv(files).collect()] == [("z", 2)]


def test_json_file_above_128_mib(spark):
    # nine long texts make the file large
    item = lambda i: F.concat(F.lit('{"Row ID": '), i.cast("string"), F.lit(', "Price": 3, "Ship Mode": "'),
                              F.repeat("letter", F.lit(15 << 20)), F.lit('"}'))
    whole = F.concat(F.lit("["), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(8)), item), ","), F.lit("]"))
    files = (spark.createDataFrame([("o/a.json", 9 * 15 << 20, "m")], "path string, length long, letter string")
             .withColumn("content", whole.cast("binary")).persist())
    df = read_landed_json(files, {"Price": "double"})
    assert sorted(tuple(r) for r in df.select("Row ID", "Price", F.length("Ship Mode")).collect()) == [
        (i, 3.0, 15 << 20) for i in range(9)]
    assert corrupt_files(files).count() == 0


def test_sources_obey_options_and_append(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("A|B\n1|x\n")
    spec = SourceSpec("s", "csv", str(tmp_path / "in"), WriteSpec("", str(tmp_path / "out"), "append"), {"SEP": "|"}, ("A", "B"))
    load_bronze(spark, spec)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "out").rglob("*.parquet")}
    assert [tuple(r) for r in load_bronze(spark, spec).collect()] == [("1", "x")], "a rerun adds nothing"
    (tmp_path / "in" / "b.csv").write_text("B|C\ny|9\n")
    assert {tuple(r) for r in load_bronze(spark, spec).collect()} == {("1", "x", None), (None, "y", None)}
    assert all(f.stat().st_mtime_ns == t for f, t in before.items()), "earlier rows aren't written again"


def test_append_registers_all_rows_and_lists_unreadable_files(spark):
    folder = run_folder(spark, "t-append")
    spec = SourceSpec("s", "json", "n", WriteSpec("strata_append.lines", f"{folder}/lines", "append"), {}, ("A",), types={"A": "bigint"})
    for night, items in enumerate([[("n/a.json", b'[{"A": 1}]'), ("n/bad.json", b"[")], [("n/b.json", b'{"A": 2}'), ("n/worse.json", b"{")]]):
        table = load_bronze(spark, spec, _files(spark, items))
        assert table.count() == spark.table("strata_append.lines").count() == night + 1
    rejected = read_current(spark, f"{folder}/lines_rejected_files")
    assert {r.path for r in rejected.collect()} == {"n/bad.json", "n/worse.json"}


def test_only_one_json_document_in_a_file(spark):
    good = {"a": b'[{"a": 1}, {"a": 2}]', "bom": b'\xef\xbb\xbf[{"a": 3}]', "one": b' {"a": {"b": [1.50, "x"]}} \n', "none": b"[]"}
    bad = {"lines": b'{"a": 1}\n{"a": 2}\n', "two": b'[{"a":1}] [{"a":2}', "text": b'[{"a": 1}] x', "comma": b'[{"a": 1},]',
           "empty": b"", "number": b"3", "cut": b'[{"a": 1}', "latin": b'[{"a": "\xe9"}]'}
    files = _files(spark, [(f"{n}.json", c) for n, c in {**good, **bad}.items()])
    assert {r.path[:-5] for r in corrupt_files(files).collect()} == set(bad)
    assert sorted(r.a for r in read_landed_json(files).collect()) == ["1", "2", "3", '{"b":[1.5,"x"]}']


def test_headers_with_repeated_and_empty_names(spark):
    files = _files(spark, [("p/a.csv", b"x,y,,\n1,2,3,4\n"), ("p/b.csv", b"x,x\n5,6\n"), ("p/c.csv", b"y\n7\n")])
    rows = read_landed_csv(files)
    assert rows.columns == ["x", "y", "_c2", "_c3", "x1"]
    assert {tuple(r) for r in rows.collect()} == {(1, 2, 3, 4, None), (5, None, None, None, 6), (None, 7, None, None, None)}
    book = _xlsx({"Worksheet": [["a", "a", None, "b"], ["1", "2", "3", "4"]]})
    assert [tuple(r) for r in read_landed_excel(_files(spark, [("a.xlsx", book)])).collect()] == [("1", "2", "3", "4")]


def test_files_of_a_folder_are_read_in_parts(spark, tmp_path):
    """Many parts and splits, one file without any line end, one cut off."""
    items = [{"n": i, "t": "}{ \n" * (i % 5)} for i in range(5000)]
    (tmp_path / "one.json").write_text(json.dumps(items))
    (tmp_path / "two.json").write_text(json.dumps(items, indent=1))
    (tmp_path / "cut.json").write_text(json.dumps(items)[:-1])
    (tmp_path / "a.csv").write_text("n,t\n" + "".join(f'{i},"line\n{i}"\n' for i in range(5000)))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_landed_json(folder_files(spark, str(tmp_path), "json"))
        assert rows.groupBy("n", "t").count().filter("count = 2").count() == 5000
        assert [r.path.rsplit("/", 1)[1] for r in corrupt_files(folder_files(spark, str(tmp_path), "json")).collect()] == ["cut.json"]
        table = read_landed_csv(folder_files(spark, str(tmp_path), "csv"))
        assert table.count() == table.filter("t = concat('line\\n', n)").count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_sources_as_configured_elsewhere(spark):
    """Option names in any case, Python's True, and the Excel connector's format name."""
    write = {"mode": "overwrite", "format": "parquet", "table_name": "", "external_location": run_folder(spark, "t-config")}
    sources = [SourceSpec.from_dict({"name": n, "format": f, "filename": "raw", "bronze_write": write, "options": o}) for n, f, o in (
        ("Products", "csv", {"header": "True", "inferSchema": "True", "quote": '"', "escape": '"'}),
        ("Orders", "json", {"multiline": "True", "inferSchema": "True"}),
        ("Customer", "com.crealytics.spark.excel", {"header": "True", "inferSchema": "True", "dataAddress": "Worksheet"}))]
    files = _files(spark, [("raw/a.csv", b"n\n1\n"), ("raw/a.json", b'[{"n": 1}]'), ("raw/a.xlsx", _xlsx({"Worksheet": [["n"], ["1"]]}))])
    assert [[str(r.n) for r in read_source(spark, s, files).collect()] for s in sources] == [["1"]] * 3
