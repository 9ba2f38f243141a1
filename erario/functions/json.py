"""JSON parsing that is strict about syntax and lenient about field types."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    json_object_keys,
    left,
    length,
    lit,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType, VariantType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value, regardless of size."""
    parsed = from_json(
        concat(lit('{"value":'), text, lit(',"closed":true}')),
        "closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    return _is_single_json_value(text) & parsed["closed"].isNotNull()


def parse(text: Column, schema: str, envelope_schema: str) -> Column:
    """Parse ``text`` as ``schema``; return null unless it is one well-formed JSON value matching ``envelope_schema``.

    ``envelope_schema`` is ``schema`` with each record typed as a variant. A mistyped field in a record
    becomes null without affecting the rest. ``from_json`` can lose the rest, so a document that does not
    match ``schema`` is parsed with ``envelope_schema`` and cast record by record, which is slower. The
    variant size limit therefore applies per record, not per document.
    """
    fallback = _cast_to_schema(
        _parse_strict(text, envelope_schema),
        DataType.fromDDL(envelope_schema),
        DataType.fromDDL(schema),
    )
    return when(
        _is_single_json_value(text), coalesce(_parse_strict(text, schema), fallback)
    )


def _is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is a single JSON value with no trailing content.

    Spark's parsers ignore anything after the first value, so ``text`` is wrapped in an object. Trailing
    content then makes the wrapper malformed, adds a key or closes it early. The final sentinel key is a
    hash of the text, so the input cannot forge it.
    """
    sentinel_key = xxhash64(text).cast("string")
    keys = json_object_keys(
        concat(lit('{"value":'), text, lit(',"'), sentinel_key, lit('":0}'))
    )
    return keys.eqNullSafe(array(lit("value"), sentinel_key))


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as ``schema``; return null on any type mismatch."""
    wrapped = concat(lit('{"value":'), text, lit(',"closed":true}'))
    parsed = from_json(
        wrapped, f"value {schema}, closed boolean, misfit string", _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        parsed,
        lambda wrapper: when(
            wrapper["closed"] & wrapper["misfit"].isNull(), wrapper["value"]
        ),
    )


def _cast_to_schema(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Recursively cast the variants in ``value`` to match ``target_type``.

    Fractional numbers and booleans are not coerced to integers.
    """
    if source_type == target_type:
        return value
    is_variant = isinstance(source_type, VariantType)
    if isinstance(target_type, ArrayType):
        items = try_variant_get(value, "$", "array<variant>") if is_variant else value
        return transform(
            items,
            lambda item: _cast_to_schema(item, VariantType(), target_type.elementType),
        )
    if isinstance(target_type, StructType):
        if is_variant:
            source_type = StructType.fromDDL(
                ", ".join(f"{name} variant" for name in target_type.names)
                or "unused variant"
            )
            value = try_variant_get(value, "$", source_type.simpleString())

        def cast_fields(struct: Column) -> Column:
            fields = {
                name: _cast_to_schema(
                    struct[name], source_type[name].dataType, target_type[name].dataType
                )
                for name in target_type.names
            }
            return when(
                struct.isNotNull(),
                F.struct(*(field.alias(name) for name, field in fields.items())),
            )

        return _evaluate_once(value, cast_fields)
    if isinstance(target_type, IntegralType):
        return try_variant_get(value, "$", "string").try_cast(target_type)
    return try_variant_get(value, "$", target_type.simpleString())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def has_key(text: Column, key: str) -> Column:
    """Check whether ``text`` is a JSON object containing ``key``, even if its value is null."""
    return array_contains(json_object_keys(text), key)


def append_numeric_field(text: Column, key: str, number: Column) -> Column:
    """Append a numeric field to the compact JSON object ``text``; return non-object values unchanged."""
    suffix = concat(
        lit(f'"{key}":'), coalesce(number.cast("string"), lit("null")), lit("}")
    )
    separator = when(text == "{}", "").otherwise(",")
    return when(
        text.startswith("{"), concat(left(text, length(text) - 1), separator, suffix)
    ).otherwise(text)
