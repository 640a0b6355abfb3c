"""JSON lines whose fields may be added, left out or retyped, as rows of declared columns.

A reader with a fixed schema drops unknown fields, and cannot tell a value that it failed to convert from a missing one.
So each line is parsed into a ``VARIANT``, which keeps whatever was sent, and its fields are converted one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.measures import finite_or_null
from seatgauge.operators.keyed import with_columns_evaluated_once

LOADED = "loaded"
INVALID = "invalid"
UNREADABLE = "unreadable"
EXTRAS_TYPE = "array<struct<name:string,value:string>>"

# Casts accept more than these forms, and would take '2024' for a date or '1d' for a number.
NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
DATE = r"[+-]?\d{4,7}-\d\d?-\d\d?"
LOCAL_TIMESTAMP_PATTERN = rf"{DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"Z|[+-]\d\d:?\d\d"

# The kinds of JSON values, by the first letters of their types in a VARIANT. All other types are numbers.
JSON_TYPES = {
    "STR": "text",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


def parse_json_records(
    lines: DataFrame,
    columns: Mapping[str, str],
    required: Collection[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Adds ``status``, ``bad_field``, the declared ``columns`` and ``extras`` to rows with a line of text as ``raw``.

    A line is 'unreadable' unless it is exactly one JSON object that names no field twice. It is 'invalid' if a value
    cannot become its column's type without loss, or if a ``required`` one is missing or null; ``bad_field`` is the
    first such column. Numbers may come as text and text as numbers, and a time without an offset is in UTC. ``extras``
    lists the undeclared fields by name, with their values as text.

    ``aliases`` map other names to columns. Where a record lacks a column, the first of its aliases that it has counts.
    """
    parsed = with_columns_evaluated_once(
        lines, _fields=_parse_json_fields(F.col("raw"))
    )
    for alias, column in (aliases or {}).items():
        if alias in columns or column not in columns:
            raise ValueError(
                f"an alias must lead from an undeclared name to a column, unlike {alias}={column}"
            )
        parsed = with_columns_evaluated_once(
            parsed, _fields=_resolve_field_alias(alias, column)
        )
    texts = with_columns_evaluated_once(
        parsed, _texts=F.col("_fields").cast("map<string,string>")
    )
    typed = with_columns_evaluated_once(
        texts, **{name: _cast_field(name, kind) for name, kind in columns.items()}
    )

    def is_bad(name: str) -> Column:
        return F.col(name).isNull() & (
            F.col("_texts")[name].isNotNull() | (name in required)
        )

    bad_field = F.when(
        F.col("_fields").isNotNull(),
        F.coalesce(*[F.when(is_bad(name), name) for name in columns]),
    )
    status = (
        F.when(F.col("_fields").isNull(), UNREADABLE)
        .when(F.isnull("bad_field"), LOADED)
        .otherwise(INVALID)
    )
    unknown = F.sort_array(F.array_except(F.map_keys("_texts"), F.lit(list(columns))))
    extras = F.transform(
        unknown,
        lambda name: F.struct(name.alias("name"), F.col("_texts")[name].alias("value")),
    )
    judged = typed.withColumn("bad_field", bad_field).withColumns(
        {"status": status, "extras": extras}
    )
    return judged.select(*lines.columns, "status", "bad_field", *columns, "extras")


def profile_schema_drift(
    lines: DataFrame, columns: Mapping[str, str], clock: str
) -> DataFrame:
    """How the readable ``raw`` lines send each ``field``: a row per JSON ``kind``, with its number of ``records``.

    A declared column that a record lacks is of the kind 'absent'. ``drift`` is 'added', 'omitted' or 'retyped', and
    null for a column that is sent as declared or as null. ``first_seen`` and ``last_seen`` come from the timestamp
    column ``clock``, where it is valid. Records of one shape are counted together before they are parted into fields.
    """
    parsed = with_columns_evaluated_once(
        lines, _fields=_parse_json_fields(F.col("raw"))
    ).where(F.col("_fields").isNotNull())
    texts = with_columns_evaluated_once(
        parsed,
        _texts=F.create_map(F.lit(clock), F.col("_fields")[clock].cast("string")),
    )
    types = F.transform(
        F.map_values("_fields"),
        lambda value: F.left(F.schema_of_variant(value), F.lit(3)),
    )
    records = with_columns_evaluated_once(
        texts,
        names=F.map_keys("_fields"),
        types=types,
        seen=_cast_field(clock, "timestamp"),
    )
    shapes = records.groupBy("names", "types").agg(
        F.count("*").alias("records"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )

    field = F.col("field")
    kind = F.when(~F.array_contains("names", F.col("field")), "absent")
    for prefix, name in JSON_TYPES.items():
        kind = kind.when(
            F.coalesce(F.map_from_arrays("names", "types")[field], F.lit("VOI"))
            == prefix,
            name,
        )
    fields = shapes.withColumn(
        "field", F.explode(F.array_union("names", F.lit(list(columns))))
    )
    numbers = [
        name for name, declared in columns.items() if declared in ("bigint", "double")
    ]
    drift = (
        F.when(~field.isin(list(columns)), "added")
        .when(F.col("kind") == "absent", "omitted")
        .when(
            ~F.col("kind").isin(
                "null", F.when(field.isin(numbers), "number").otherwise("text")
            ),
            "retyped",
        )
    )
    judged = fields.withColumn("kind", kind.otherwise("number")).withColumn(
        "drift", drift
    )
    span = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return judged.groupBy("field", "kind", "drift").agg(
        F.sum("records").alias("records"), *span
    )


def _parse_json_fields(line: Column) -> Column:
    """The fields of a line that is one object. The parser stops after a value, so a mark must come right after it."""
    mark = uuid.uuid4().hex
    pair = F.try_parse_json(
        F.concat(F.lit('{"record":'), line, F.lit(f',"{mark}":0}}'))
    )
    parts = F.try_variant_get(pair, "$", "map<string,variant>")

    def record_of(known: Column) -> Column:
        is_whole = (F.size(known) == 2) & F.map_contains_key(known, mark)
        return F.when(
            is_whole, F.try_variant_get(known["record"], "$", "map<string,variant>")
        )

    return F.transform(F.array(parts), record_of)[0]


def _resolve_field_alias(alias: str, column: str) -> Column:
    stands_in = F.map_contains_key("_fields", alias) & ~F.map_contains_key(
        "_fields", column
    )
    renamed = F.transform_keys(
        "_fields", lambda name, _: F.when(name == alias, column).otherwise(name)
    )
    return F.when(stands_in, renamed).otherwise(F.col("_fields"))


def _cast_field(name: str, kind: str) -> Column:
    """A field's value as a column's type, or null."""
    text = F.col("_texts")[name]

    def has_form(pattern: str) -> Column:
        return text.rlike(rf"\A(?:{pattern})\z")

    match kind:
        case "string":
            is_text = F.schema_of_variant(F.col("_fields")[name]) == "STRING"
            return F.when(~F.left(text, F.lit(1)).isin("{", "[") | is_text, text)
        case "bigint":
            return F.when(
                has_form(r"[+-]?\d+(?:\.0*)?"),
                F.substring_index(text, ".", 1).try_cast(kind),
            )
        case "double":
            return F.when(has_form(NUMBER_PATTERN), finite_or_null(text.try_cast(kind)))
        case "date":
            return F.when(has_form(DATE), text.try_cast(kind))
        case "timestamp":
            zoned = F.when(
                has_form(f"{LOCAL_TIMESTAMP_PATTERN}(?:{UTC_OFFSET_PATTERN})"), text
            )
            return zoned.when(
                has_form(LOCAL_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
            ).try_cast(kind)
    raise ValueError(f"{name} cannot be read as {kind}")
