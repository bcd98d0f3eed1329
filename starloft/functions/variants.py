"""Strict JSON parsing using Spark's variant type.

`from_json` coerces the number 7 to the string '7' and accepts trailing content after the closing brace. These
expressions do neither: the entire document must be valid, and a value of the wrong type becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starloft.functions import ColumnOrName, as_column

# Variant types accepted for each leaf type in a schema, as regexes matched against `schema_of_variant`.
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
_ACCEPTED_TYPE_PATTERNS = {
    StringType: "^STRING",
    BooleanType: "^BOOLEAN",
    LongType: "^BIGINT",
    DoubleType: _NUMERIC_TYPE_PATTERN,
    DecimalType: _NUMERIC_TYPE_PATTERN,
}


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one valid JSON object.

    To detect trailing content, the text is wrapped in a JSON array with its own hash appended as a sentinel. The
    sentinel parses as the second element only if exactly one complete value precedes it.
    """
    text = as_column(text)
    sentinel = xxhash64(text)
    wrapped = when(
        text.rlike(r"\A[ \t\r\n]*\{"),
        concat(lit("["), text, lit(","), sentinel, lit("]")),
    )
    valid = F.filter(
        array(try_parse_json(wrapped)),
        lambda doc: try_variant_get(doc, "$[1]", "long") == sentinel,
    )
    return try_variant_get(get(valid, 0), "$[0]", "variant")


def variant_to_map(value: ColumnOrName) -> Column:
    """Cast a variant to a map, returning null if it isn't a JSON object."""
    return as_column(value).try_cast("map<string,variant>")


def variant_to_array(value: ColumnOrName) -> Column:
    """Cast a variant to an array, returning null if it isn't a JSON array."""
    return as_column(value).try_cast("array<variant>")


def scalar_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a scalar variant: 'string', 'boolean', 'null' or 'number'."""
    type_names = expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    return coalesce(try_element_at(type_names, schema_of_variant(value)), lit("number"))


def conform_to_schema(value: ColumnOrName, schema: DataType) -> Column:
    """Cast a variant to the schema. Missing values and type mismatches become null; unknown keys are ignored."""
    return _cast_leaves(as_column(value).try_cast(_with_variant_leaves(schema)), schema)


def _with_variant_leaves(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_variant_leaves(schema.elementType))
    if isinstance(schema, MapType):
        return MapType(StringType(), _with_variant_leaves(schema.valueType))
    return VariantType()


def _cast_leaves(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        fields = [
            _cast_leaves(value[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: _cast_leaves(element, schema.elementType)
        )
    if isinstance(schema, MapType):
        return transform_values(
            value, lambda _, map_value: _cast_leaves(map_value, schema.valueType)
        )
    if isinstance(schema, VariantType):
        return value
    return when(
        schema_of_variant(value).rlike(_ACCEPTED_TYPE_PATTERNS[type(schema)]),
        value.try_cast(schema),
    )
