"""JSON message encoding and decoding for the two record types.

Decoding never drops a message: a value that is null, empty, cut off, not JSON
or not an object yields a row whose fields are all null, and a field of the
wrong JSON type or out of range is null on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from .. import schemas


def payload_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_object(text: Column, fields: T.StructType) -> Column:
    """``text`` parsed as exactly one JSON object; null for anything else.

    The parser stops after the first value and would accept what follows it, so
    the text is parsed as the only item of a list. Text fields are read as typed
    values, because a plain read turns numbers, flags and objects into text.
    """
    wire = T.StructType([T.StructField(f.name, f.dataType if _is_plain(f) else T.VariantType()) for f in fields])
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(wire), _STRICT)
    return F.when(F.size(items) == 1, items[0])


def _is_plain(field: T.StructField) -> bool:
    return not isinstance(field.dataType, (T.StringType, T.ArrayType))


def _typed(wire: Column, field: T.StructField) -> Column:
    """A field of the parsed object, null unless it has the declared JSON type."""
    value = wire.getField(field.name)
    if _is_plain(field):
        return value
    kind = F.schema_of_variant(value)
    if isinstance(field.dataType, T.ArrayType):
        return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), value.cast(field.dataType))
    return F.when(kind == "STRING", value.cast("string"))


def _text_or_number(wire: Column, field: T.StructField, text: Column) -> Column:
    """A text field, in which a number counts as its own text.

    The parser keeps a number's value, not its spelling (``1.50``). So numbers behind
    the field's name are looked up in the payload, and the last one of that value is
    taken. A field inside another object can have the name too, and the name can be
    written with escapes; then the value may have no match and is spelled anew.
    """
    value = wire.getField(field.name)
    kind = F.schema_of_variant(value)
    found = F.regexp_extract_all(text, F.lit(f'"{field.name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(found, lambda number: number.try_cast("double") == value.cast("double"))
    return F.coalesce(_typed(wire, field), F.when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE"), F.coalesce(
        F.try_element_at(same, F.lit(-1)), value.cast("string"))))


def parse_submission(value: Column) -> Column:
    """The payload parsed against the submission wire schema (one parse)."""
    return one_object(payload_text(value), schemas.SUBMISSION_WIRE)


_EXACT_DOUBLE = float(2 ** 53)


def _post_time(wire: Column, text: Column) -> Column:
    """Epoch seconds from the parsed double: a fraction truncates toward zero,
    a value outside BIGINT is null. Beyond 2^53 a double is no longer exact,
    so there the number's own text is read again (a rare, lazy branch)."""
    d = wire.getField("post_time")
    exact = F.get_json_object(text, "$.post_time").try_cast("decimal(38,6)").try_cast("bigint")
    return F.when(F.abs(d) < F.lit(_EXACT_DOUBLE), d.try_cast("bigint")).when(d.isNotNull(), exact)


def submission_fields(wire: Column, text: Column) -> list[Column]:
    """The eleven record fields from a parsed payload and its text.

    ``post_time`` accepts integer or float epoch seconds; a fraction truncates
    toward zero and a value outside BIGINT becomes null.
    """
    def read(field: T.StructField) -> Column:
        if field.name == "post_time":
            return _post_time(wire, text)
        return _typed(wire, field) if _is_plain(field) else _text_or_number(wire, field, text)

    return [read(f).alias(f.name) for f in schemas.SUBMISSION_WIRE]


def parse_profile(value: Column) -> Column:
    """The payload parsed against the profile schema (one parse)."""
    return one_object(payload_text(value), schemas.PROFILE)


def encode_record(*cols: str | Column) -> Column:
    """A UTF-8 JSON object of ``cols`` with nulls written explicitly."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def decoded_submissions(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Flatten decoded submission records: ``keep`` columns, the eleven fields, timestamp.

    The payload is parsed in its own projection and the fields are read from
    that one result, so each message is parsed once however many fields are used.
    """
    parsed = messages.select(*keep, parse_submission(F.col("value")).alias("_wire"), "timestamp",
                             F.col("value").alias("_value"))
    fields = submission_fields(F.col("_wire"), payload_text(F.col("_value")))
    return parsed.select(*keep, *fields, "timestamp")


def decoded_profiles(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Flatten decoded profile records: ``keep`` columns and the eight fields. Unlike
    in submissions, a number in a text field has the wrong type and gives null."""
    parsed = messages.select(*keep, parse_profile(F.col("value")).alias("_wire"))
    return parsed.select(*keep, *[_typed(F.col("_wire"), f).alias(f.name) for f in schemas.PROFILE])


_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def mended_payload(value: Column) -> Column:
    """The submission payload written anew without three known sender faults.

    A list of exactly one object is read as that object, a field whose name is
    absent is taken from the first name that differs in ASCII case only, and a
    quoted number in a number field loses its quotes. Null when there is no object.
    """
    text = payload_text(value)
    entries = T.MapType(T.StringType(), T.VariantType())
    inside = F.regexp_extract(text, r"(?s)^\s*\[(.*)\]\s*$", 1)
    unwrapped = F.when(text.rlike(r"^\s*\["), inside).otherwise(text)
    items = F.from_json(F.concat(F.lit("["), unwrapped, F.lit("]")), T.ArrayType(entries), _STRICT)
    folded = lambda name: F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def token(field: T.StructField, item: Column) -> Column:
        if not _is_plain(field):
            return F.to_json(item)
        bare = F.when(F.schema_of_variant(item) == "STRING", item.cast("string"))
        return F.when(bare.rlike(_NUMBER), bare).otherwise(F.to_json(item))

    def written(found: Column) -> Column:
        fields = []
        for field in schemas.SUBMISSION_WIRE:
            alike = F.array_min(F.filter(F.map_keys(found), lambda name: folded(name) == field.name))
            name = F.when(F.map_contains_key(found, field.name), F.lit(field.name)).otherwise(alike)
            fields.append(F.concat(F.lit(f'"{field.name}":'), _once(found[name], lambda item: token(field, item))))
        # concat_ws leaves out fields that are absent.
        return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))

    return F.encode(_once(items, lambda i: F.when(F.size(i) == 1, _once(i[0], written))), "UTF-8")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]
