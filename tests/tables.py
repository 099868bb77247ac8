"""Builders for small input tables of synthetic test data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from boardwright.sources.schemas import SCHEMAS

DATABASES_DECLARATION = 'export const REQUIRED_DATABASES = [{ type: "share", path: "share:a", alias: "a" }];\n'
RESOURCES = [{"url": "share:a", "alias": "a"}]


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for table in {*SCHEMAS, *tables}:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def to_datetime(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_report_id(number: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 100 | number))


def make_order(
    order_id, placed_at="2024-01-10", country="DE", loaded="2024-01-10"
) -> tuple:
    return order_id, to_datetime(placed_at), country, to_datetime(loaded)


def make_order_line(
    order_id, product_id=1, price=100, quantity=1, discount=0, loaded="2024-01-10"
) -> tuple:
    measures = (
        None if x is None else Decimal(str(x)) for x in (price, quantity, discount)
    )
    return order_id, product_id, *measures, to_datetime(loaded)


def make_report(
    number, title, content="old", description="old", resources=RESOURCES
) -> tuple:
    return make_report_id(number), title, description, content, 1, resources


def manifest(title="Sales", **overrides) -> str:
    defaults = {
        "id": "",
        "title": title,
        "description": "new",
        "requiredResources": RESOURCES,
    }
    return json.dumps({**defaults, **overrides})


def make_report_files(
    name, manifest_json, source=DATABASES_DECLARATION + "new", branch="main"
) -> list[tuple]:
    files = {"report_metadata.json": manifest_json, f"{name}.tsx": source}
    return [
        (f"reports/{name}/{file}", branch, text)
        for file, text in files.items()
        if text is not None
    ]


def edit(edit_id, target, kind, value, edited_at, received="2024-01-01") -> tuple:
    fields = (
        (value, "edited", None, None)
        if kind == "metadata"
        else (None, None, value, RESOURCES)
    )
    return edit_id, target, kind, *fields, to_datetime(edited_at), to_datetime(received)


def make_event(
    event_id, kind, branch, occurred_at, folders=(), base="main", received=None
) -> tuple:
    paths = [f"reports/{name}/{name}.tsx" for name in folders]
    return (
        event_id,
        kind,
        branch,
        base,
        paths,
        to_datetime(occurred_at),
        to_datetime(received or occurred_at),
    )
