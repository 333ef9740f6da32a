"""Strict JSON parsing that accepts or rejects each document as a whole."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_strictly(json_df: DataFrame, schema: str) -> DataFrame:
    """Parse ``json_text`` into a ``document`` column, which is null unless it is one complete value matching ``schema``.

    Missing, null and unknown fields are allowed, but a top-level array must not contain nulls. Plain ``from_json`` is
    too permissive in three ways:

    - It coerces any value to a string, so string fields are parsed as variants and type-checked.
    - It does not distinguish top-level arrays from objects, so the input is wrapped in an envelope object.
    - It ignores content after the first value, or parses it as part of the envelope. To catch this, the input must also
      form a single-element array when bracketed, and the envelope ends with a checksum of the input that the parser
      only reaches if the input does not close the envelope early.
    """
    data_type = DataType.fromDDL(schema)
    envelope_schema = (
        StructType()
        .add("parsed", _strings_to_variants(data_type))
        .add("seal", LongType())
        .add("corrupt", StringType())
    )
    wrapped_json = expr(
        """concat('{"parsed":', json_text, ',"seal":', xxhash64(json_text), '}')"""
    )
    parsed = col("parsed")
    is_single_value = expr(
        "seal = xxhash64(json_text) AND json_array_length(concat('[', json_text, ']')) = 1"
    )
    is_valid = (
        isnull("corrupt") & is_single_value & _has_valid_string_types(parsed, data_type)
    )
    if isinstance(data_type, ArrayType):
        is_valid &= forall(parsed, isnotnull)
    # Generators block predicate pushdown, so the JSON is parsed only once regardless of how the result is used.
    return json_df.select(
        "*", inline(array(from_json(wrapped_json, envelope_schema, _OPTIONS)))
    ).select(
        *json_df.columns,
        explode(array(when(is_valid, parsed.cast(data_type)))).alias("document")
    )


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_valid_string_types(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _has_valid_string_types(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value,
            lambda element: _has_valid_string_types(element, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
    return lit(True)
