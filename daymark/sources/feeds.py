"""Parse CSV and JSON feed lines from upstream systems. Malformed lines never raise an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    substring,
    trim,
    when,
)

from daymark.functions.dates import date_from_key
from daymark.functions.money import AMOUNT_TYPE
from daymark.spec import STANDARD_SPEC, CalendarSpec

# Entry fields in CSV column order. All arrive as strings.
ENTRY_FIELDS = ("entry_ref", "day", "amount")
_ENTRY_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in ENTRY_FIELDS)}>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse_csv_entry(line: Column) -> Column:
    fields = split(line, ",")
    entry = struct(*(get(fields, index) for index in range(len(ENTRY_FIELDS))))
    return when(size(fields) == len(ENTRY_FIELDS), entry.cast(_ENTRY_SCHEMA))


def _build_sentinel(line: Column) -> Column:
    """Return the line's SHA-256 hash as a sentinel value that cannot occur in the line itself."""
    return sha2(line, 256)


def _parse_json_envelope(line: Column) -> Column:
    """Parse the line inside a JSON array, between two sentinel entries.

    The wrapper is needed because Spark ignores trailing content after a top-level object. The sentinels
    detect a line that closes the array early. Fields are parsed as variants because a string schema would
    make JSON strings and numbers indistinguishable.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in ENTRY_FIELDS)
    wrapped_json = format_string(
        '{"entries": [{"entry_ref": "%1$s"}, %2$s, {"entry_ref": "%1$s"}]}',
        _build_sentinel(line),
        line,
    )
    return from_json(
        wrapped_json,
        f"entries array<struct<{fields_ddl}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_json_entry(envelope: Column, line: Column) -> Column:
    start_sentinel, entry, end_sentinel = (
        get(envelope["entries"], index) for index in range(3)
    )
    is_well_formed = envelope["broken"].isNull() & (size(envelope["entries"]) == 3)
    for sentinel in (start_sentinel, end_sentinel):
        is_well_formed &= sentinel["entry_ref"].cast("string") == _build_sentinel(line)
    for name in ENTRY_FIELDS:
        is_well_formed &= coalesce(schema_of_variant(entry[name]), lit("VOID")).isin(
            "STRING", "VOID"
        )
    return when(is_well_formed, entry.cast(_ENTRY_SCHEMA))


def parse_day(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd``, ``yyyyMMdd`` or a five-digit serial key. Return null for anything else."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return (
        when(text.rlike(r"\A[0-9]{5}\z"), date_from_key(text.try_cast("int")))
        .when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
        .when(
            text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
        )
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign, up to 12 integer digits and up to 2 decimals; otherwise return null."""
    return when(
        text.rlike(r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"), text.try_cast(AMOUNT_TYPE)
    )


def parse_entries(lines: DataFrame, spec: CalendarSpec = STANDARD_SPEC) -> DataFrame:
    """Parse each line into ``entry_ref``, ``calendar_date`` and ``amount``, or set ``fault`` if it is invalid.

    ``fault`` is the first matching error code: ``header``, ``malformed``, ``bad_date``, ``out_of_range`` or
    ``bad_amount``. Fields are trimmed, and missing JSON fields are treated as empty.
    """
    line = col("raw_line")
    line_format = col("line_format")
    entry = when(line_format == "csv", _parse_csv_entry(line)).otherwise(
        _extract_json_entry(col("envelope"), line)
    )
    error_code = (
        when(line == ",".join(ENTRY_FIELDS), "header")
        .when(col("entry_ref").isNull() | (col("entry_ref") == ""), "malformed")
        .when(col("calendar_date").isNull(), "bad_date")
        .when(~spec.covers(col("calendar_date")), "out_of_range")
        .when(col("amount").isNull(), "bad_amount")
    )
    parsed_cols = ("entry_ref", "calendar_date", "amount")
    return (
        lines.withColumn(
            "envelope", when(line_format == "json", _parse_json_envelope(line))
        )
        .withColumn("entry", entry)
        .withColumns({name: trim(col("entry")[name]) for name in ENTRY_FIELDS})
        .withColumns(
            {
                "calendar_date": parse_day(col("day")),
                "amount": parse_amount(col("amount")),
            }
        )
        .withColumn("fault", error_code)
        .select(
            *lines.columns,
            "fault",
            *(
                when(col("fault").isNull(), col(name)).alias(name)
                for name in parsed_cols
            ),
        )
    )
