"""Strict JSON parsing that distinguishes malformed documents from field type mismatches."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    when,
)

from hailstat.functions.numbers import ColumnOrName
from hailstat.schemas import Columns, to_struct_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# from_json ignores trailing content after the first value. To detect it, each payload is wrapped in
# an array ending with a sentinel, which is the second element only if the payload is a single
# value. The wrapper and sentinel keys are random so that a payload can't spoof them.
_ITEMS, _END_KEY = (f"_{secrets.token_hex(8)}" for _ in range(2))
_END_SENTINEL = f'{{"{_END_KEY}":true}}'


def parse_object(df: DataFrame, json_col: ColumnOrName, fields: Columns) -> DataFrame:
    """Parse one JSON object per row, adding the columns `document` and `mistyped`.

    `document` is a struct of `fields`, or null unless the input is exactly one complete object. A
    type mismatch nulls only the affected field and sets `mistyped`.
    """
    return _parse(df, json_col, fields, is_array=False)


def parse_array(df: DataFrame, json_col: ColumnOrName, fields: Columns) -> DataFrame:
    """Like `parse_object`, for a JSON array whose elements are objects or null."""
    return _parse(df, json_col, fields, is_array=True)


def array_items(json_col: ColumnOrName, element_type: str) -> Column:
    """Re-parse an array already validated by `parse_array`, using a different element type."""
    return from_json(json_col, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def typed_fields(struct_col: str, fields: Columns) -> list[Column]:
    """Flatten a parsed struct into typed columns; integers that overflow their type become null."""
    return [
        expr(f"try_cast({struct_col}.`{name}` AS {data_type}) AS `{name}`")
        for name, data_type in fields.items()
    ]


def _widen_integer_fields(fields: Columns) -> Columns:
    """Widen int fields to bigint so that large values aren't reported as type mismatches."""
    return {
        name: "bigint" if dtype == "int" else dtype for name, dtype in fields.items()
    }


def _parse(
    df: DataFrame, json_col: ColumnOrName, fields: Columns, is_array: bool
) -> DataFrame:
    sentinel = f"[{_END_SENTINEL}]" if is_array else _END_SENTINEL
    wrapped = concat(lit(f'{{"{_ITEMS}":['), json_col, lit(f",{sentinel}]}}"))

    def parse_json(schema: Columns) -> Column:
        ddl = f"array<{to_struct_ddl(schema)}>" if is_array else to_struct_ddl(schema)
        return from_json(
            wrapped, f"{_ITEMS} array<{ddl}>, error string", _STRICT_JSON_OPTIONS
        )

    second = f"get(get({_ITEMS}, 1), 0)" if is_array else f"get({_ITEMS}, 1)"
    no_error = isnull("error")
    is_single = expr(f"size({_ITEMS}) = 2 AND {second}.{_END_KEY}")
    # Re-parse only the rows with errors, using an empty schema to check the syntax alone.
    is_well_formed = when(no_error, True).otherwise(parse_json({})["error"].isNull())
    output_cols = {
        "document": when(is_single & is_well_formed, get(_ITEMS, 0)),
        "mistyped": ~no_error,
    }
    # The generator blocks predicate pushdown, so the JSON is parsed once however it is used.
    parsed = df.select(
        "*",
        inline(
            array(parse_json({**_widen_integer_fields(fields), _END_KEY: "boolean"}))
        ),
    )
    return parsed.withColumns(output_cols).drop(_ITEMS, "error")
