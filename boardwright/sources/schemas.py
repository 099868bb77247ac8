"""Declared schemas for the input tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_KEY_TYPE = LongType()
_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
_RESOURCES_TYPE = ArrayType(_struct(url=_STRING_TYPE, alias=_STRING_TYPE))
_REVENUE_FIELDS = {
    "unit_price": DecimalType(12, 2),
    "quantity": DecimalType(6, 0),
    "discount": DecimalType(3, 2),
}

_REPORT_SCHEMA = _struct(
    id=_STRING_TYPE,
    title=_STRING_TYPE,
    description=_STRING_TYPE,
    content=_STRING_TYPE,
    api_version=IntegerType(),
    required_resources=_RESOURCES_TYPE,
)
_SHARED_TABLE_FIELDS = {
    "url": _STRING_TYPE,
    "schema_name": _STRING_TYPE,
    "table_name": _STRING_TYPE,
}

SCHEMAS = {
    "sales_orders": _struct(
        order_id=_KEY_TYPE,
        order_date=_TIMESTAMP_TYPE,
        ship_country=_STRING_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "order_details": _struct(
        order_id=_KEY_TYPE,
        product_id=_KEY_TYPE,
        **_REVENUE_FIELDS,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "staged_details": _struct(
        row_id=_KEY_TYPE,
        order_id=_STRING_TYPE,
        product_id=_STRING_TYPE,
        **_REVENUE_FIELDS,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "products": _struct(
        product_id=_KEY_TYPE, category_id=_KEY_TYPE, product_name=_STRING_TYPE
    ),
    "categories": _struct(category_id=_KEY_TYPE, category_name=_STRING_TYPE),
    "report_files": _struct(
        path=_STRING_TYPE, branch=_STRING_TYPE, content=_STRING_TYPE
    ),
    "report_registry": _REPORT_SCHEMA,
    "studio_reports": _REPORT_SCHEMA,
    "registry_edits": _struct(
        edit_id=_KEY_TYPE,
        report_id=_STRING_TYPE,
        kind=_STRING_TYPE,
        title=_STRING_TYPE,
        description=_STRING_TYPE,
        content=_STRING_TYPE,
        required_resources=_RESOURCES_TYPE,
        edited_at=_TIMESTAMP_TYPE,
        received_at=_TIMESTAMP_TYPE,
    ),
    "repo_events": _struct(
        event_id=_KEY_TYPE,
        event_type=_STRING_TYPE,
        branch=_STRING_TYPE,
        base_branch=_STRING_TYPE,
        changed_paths=ArrayType(_STRING_TYPE),
        occurred_at=_TIMESTAMP_TYPE,
        received_at=_TIMESTAMP_TYPE,
    ),
    "share_tables": _struct(**_SHARED_TABLE_FIELDS),
    "share_columns": _struct(
        **_SHARED_TABLE_FIELDS,
        column_name=_STRING_TYPE,
        position=IntegerType(),
        data_type=_STRING_TYPE,
    ),
    # Row values are in additional columns, which are read with their stored types.
    "share_rows": _struct(row_id=_KEY_TYPE, **_SHARED_TABLE_FIELDS),
}

# A source may omit these tables: not every share publishes column metadata or has hosted rows.
OPTIONAL_TABLES = ("share_columns", "share_rows")

# Upstream producers store these order line keys as strings or as any numeric type.
LINE_KEYS = ("order_id", "product_id")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` if a declared column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        cast_on_read = table == "order_details" and field.name in LINE_KEYS
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type and not cast_on_read:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
