"""Strict JSON parsing: the input must be exactly one complete JSON value."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, schema_of_variant, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from askloom.functions.columns import (
    ColumnOrName,
    as_column,
    with_column_evaluated_once,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The sentinel is random so that input text cannot spoof the wrapper around it.
_SENTINEL = 2**30 + secrets.randbits(30)
_WRAPPER_FIELD = f"found_{_SENTINEL}"
_DOCUMENT_SQL = f"get(_frame.{_WRAPPER_FIELD}, 0)"


def with_json(df: DataFrame, name: str, text: ColumnOrName, schema: str) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``; null unless it is a single JSON value.

    Fields and array elements of the wrong type become null, except that string types accept any
    value as JSON text. Only rows with a type mismatch are reparsed, to recover valid array elements.
    """
    data_type = DataType.fromDDL(schema)
    lenient_sql = f"try_variant_get(try_parse_json(_frame.misfit), '$.{_WRAPPER_FIELD}[0]', '{schema}')"
    repair_sql = _repair_arrays_sql(_DOCUMENT_SQL, "lenient", data_type)
    fallback_sql = f"transform(array({lenient_sql}), lenient -> {repair_sql})[0]"
    document_sql = f"IF({_sentinel_check_sql(data_type)}, IF(_frame.misfit IS NULL, {_DOCUMENT_SQL}, {fallback_sql}), NULL)"
    return (
        _parse_with_sentinel(df, text, data_type)
        .withColumn(name, expr(document_sql))
        .drop("_frame")
    )


def with_typed_json(
    df: DataFrame,
    name: str,
    text: ColumnOrName,
    schema: str,
    untyped_fields: Collection[str] = (),
) -> DataFrame:
    """Parse JSON like ``with_json``, but null the whole document on any type mismatch.

    Only map values and the string fields named in ``untyped_fields`` may hold any JSON value.
    """
    variant_schema = _replace_strings_with_variants(
        DataType.fromDDL(schema), untyped_fields
    )
    checks = [
        _sentinel_check_sql(variant_schema),
        "_frame.misfit IS NULL",
        *_build_string_type_checks(_DOCUMENT_SQL, variant_schema),
    ]
    document = expr(
        f"IF({' AND '.join(checks)}, CAST({_DOCUMENT_SQL} AS {schema}), NULL)"
    )
    return (
        _parse_with_sentinel(df, text, variant_schema)
        .withColumn(name, document)
        .drop("_frame")
    )


def variant_text(value: ColumnOrName) -> Column:
    """Return the variant as a string if it holds a JSON string, otherwise null."""
    return when(
        schema_of_variant(value) == "STRING", as_column(value).try_cast("string")
    )


def variant_number(value: ColumnOrName) -> Column:
    """Return the variant as a double if it holds a JSON number, otherwise null."""
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, as_column(value).try_cast("double"))


def _parse_with_sentinel(
    df: DataFrame, text: ColumnOrName, data_type: DataType
) -> DataFrame:
    """Parse the text wrapped in a two-element array whose second element holds the sentinel.

    On its own, ``from_json`` ignores trailing content and accepts a single object as a one-element
    array. The wrapper detects both cases in a single pass.
    """
    wrapped_json = concat(
        lit(f'{{"{_WRAPPER_FIELD}":['),
        text,
        lit(f",{_build_sentinel(data_type)[0]}]}}"),
    )
    schema = (
        StructType().add(_WRAPPER_FIELD, ArrayType(data_type)).add("misfit", "string")
    )
    return with_column_evaluated_once(
        df, "_frame", from_json(wrapped_json, schema, _JSON_OPTIONS)
    )


def _sentinel_check_sql(data_type: DataType) -> str:
    sentinel_sql = _build_sentinel(data_type, f"get(_frame.{_WRAPPER_FIELD}, 1)")[1]
    return f"array_size(_frame.{_WRAPPER_FIELD}) = 2 AND try_cast({sentinel_sql} AS int) = {_SENTINEL}"


def _build_sentinel(data_type: DataType, value_sql: str = "") -> tuple[str, str]:
    """Return JSON with the sentinel as its first leaf, and SQL to read that leaf from ``value_sql``."""
    if isinstance(data_type, ArrayType):
        inner_json, leaf_sql = _build_sentinel(
            data_type.elementType, f"get({value_sql}, 0)"
        )
        return f"[{inner_json}]", leaf_sql
    if isinstance(data_type, StructType):
        inner_json, leaf_sql = _build_sentinel(
            data_type[0].dataType, f"{value_sql}.{data_type[0].name}"
        )
        return f'{{"{data_type[0].name}":{inner_json}}}', leaf_sql
    return str(_SENTINEL), value_sql


def _repair_arrays_sql(strict_sql: str, lenient_sql: str, data_type: DataType) -> str:
    """Build SQL that falls back to ``lenient_sql`` for arrays nulled by an invalid element."""
    if "array<" not in data_type.simpleString():
        return strict_sql
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{name}', {_repair_arrays_sql(f'{strict_sql}.{name}', f'{lenient_sql}.{name}', field.dataType)}"
            for name, field in zip(data_type.names, data_type)
        )
        return f"IF({strict_sql} IS NULL, NULL, named_struct({fields_sql}))"
    element_sql = _repair_arrays_sql("kept", "saved", data_type.elementType)
    repaired_sql = (
        f"zip_with({strict_sql}, {lenient_sql}, (kept, saved) -> {element_sql})"
    )
    return f"coalesce({repaired_sql}, {strict_sql}, {lenient_sql})"


def _replace_strings_with_variants(
    data_type: DataType, untyped_fields: Collection[str]
) -> DataType:
    """Replace string types outside ``untyped_fields`` with variants, which preserve the JSON type."""
    if isinstance(data_type, StringType):
        return VariantType()
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _replace_strings_with_variants(data_type.elementType, untyped_fields)
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                (
                    field
                    if field.name in untyped_fields
                    else StructField(
                        field.name,
                        _replace_strings_with_variants(field.dataType, untyped_fields),
                    )
                )
                for field in data_type
            ]
        )
    return data_type


def _build_string_type_checks(value_sql: str, data_type: DataType) -> Iterator[str]:
    """Yield SQL predicates checking that every variant within a value is a string or null."""
    if isinstance(data_type, VariantType):
        yield f"nvl(schema_of_variant({value_sql}), 'VOID') IN ('STRING', 'VOID')"
    elif isinstance(data_type, ArrayType):
        if checks := list(_build_string_type_checks("item", data_type.elementType)):
            yield f"forall({value_sql}, item -> {' AND '.join(checks)}) IS NOT FALSE"
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _build_string_type_checks(
                f"{value_sql}.{field.name}", field.dataType
            )
