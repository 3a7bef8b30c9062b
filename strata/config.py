"""Declarative configuration: expected source schemas, sources and table specs.

Specs are plain dataclasses built from dicts, so a job's configuration can live
in a JSON file next to it. Locations are always arguments; nothing here names
a storage path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from strata.operators.schema import cleaned_name

# Expected source headers, in order, as the delivering systems write them.
CUSTOMER_HEADERS = [
    "Customer ID", "Customer Name", "email", "phone", "address", "Segment",
    "Country", "City", "State", "Postal Code", "Region",
]
PRODUCT_HEADERS = ["Product ID", "Category", "Sub-Category", "Product Name", "State", "Price per product"]
# Columns some product deliveries add; kept (with NULL values, like any extra
# column) even when no file of a run carries them, so the table schema is stable.
PRODUCT_OPTIONAL_HEADERS = ["Supplier Code"]
ORDER_HEADERS = [
    "Customer ID", "Discount", "Order Date", "Order ID", "Price", "Product ID",
    "Profit", "Quantity", "Row ID", "Ship Date", "Ship Mode",
]
HEADERS = {"customer": CUSTOMER_HEADERS, "products": PRODUCT_HEADERS, "orders": ORDER_HEADERS}

# Column types that must not depend on which files arrive. Discounts come as numbers and as text.
PRODUCT_TYPES = {h: "string" for h in PRODUCT_HEADERS + PRODUCT_OPTIONAL_HEADERS} | {"Price per product": "double"}
ORDER_TYPES = {h: "string" for h in ORDER_HEADERS} | {
    "Price": "double", "Profit": "double", "Quantity": "bigint", "Row ID": "bigint"}

# Columns the silver layer keeps from each bronze table.
SILVER_CUSTOMER_COLUMNS = ["Customer_Name", "Customer_ID", "Country"]
SILVER_PRODUCT_COLUMNS = ["Product_ID", "Category", "Sub_Category"]
SILVER_ORDER_COLUMNS = ["Order_ID", "Order_Date", "Customer_ID", "Product_ID", "Profit"]


def bronze_names(headers: Sequence[str]) -> list[str]:
    """Bronze column names: headers with spaces and hyphens as underscores."""
    return [cleaned_name(h) for h in headers]


def landed_names(headers: Sequence[str]) -> list[str]:
    """Names as the landing zone stores them: cleaned and lower case."""
    return [cleaned_name(h).lower() for h in headers]


@dataclass(frozen=True)
class WriteSpec:
    """Where and how a table is stored."""

    table_name: str
    location: str
    mode: str = "overwrite"
    format: str = "parquet"

    @staticmethod
    def from_dict(d: Mapping) -> "WriteSpec":
        return WriteSpec(
            table_name=d["table_name"],
            location=d.get("external_location") or d["location"],
            mode=d.get("mode", "overwrite"),
            format=d.get("format", "parquet"),
        )


@dataclass(frozen=True)
class SourceSpec:
    """A named raw source: reader format, file location, reader options and target table."""

    name: str
    format: str
    path: str
    write: WriteSpec
    options: Mapping[str, str] = field(default_factory=dict)
    headers: Sequence[str] = ()
    optional_headers: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def from_dict(d: Mapping) -> "SourceSpec":
        opts = {k: str(v) for k, v in (d.get("options") or {}).items() if v is not None}
        return SourceSpec(
            name=d["name"],
            format=d["format"],
            path=d.get("filename") or d["path"],
            write=WriteSpec.from_dict(d["bronze_write"]),
            options=opts,
            headers=tuple(d.get("headers") or ()),
            optional_headers=tuple(d.get("optional_headers") or ()),
            types=dict(d.get("types") or {}),
        )


def shipped_sources(landing_dir: str, bronze_dir: str, database: str = "bronze") -> dict[str, SourceSpec]:
    """The three shipped sources, reading files under ``landing_dir``.

    Products are CSV with a header row and doubled-quote escaping, Orders are
    multi-line JSON documents, Customer is the ``Worksheet`` sheet of Excel
    workbooks.
    """
    return {
        "Products": SourceSpec(
            "Products", "csv", f"{landing_dir}/product",
            WriteSpec(f"{database}.products", f"{bronze_dir}/products"),
            {"header": "true", "inferSchema": "true", "quote": '"', "escape": '"'},
            PRODUCT_HEADERS,
            PRODUCT_OPTIONAL_HEADERS,
            PRODUCT_TYPES,
        ),
        "Orders": SourceSpec(
            "Orders", "json", f"{landing_dir}/order",
            WriteSpec(f"{database}.orders", f"{bronze_dir}/orders"),
            {"multiLine": "true"},
            ORDER_HEADERS,
            (),
            ORDER_TYPES,
        ),
        "Customer": SourceSpec(
            "Customer", "xlsx", f"{landing_dir}/customer",
            WriteSpec(f"{database}.customer", f"{bronze_dir}/customer"),
            {"header": "true", "dataAddress": "Worksheet"},
            CUSTOMER_HEADERS,
        ),
    }
