"""Validation and resolution of time zone names stored in a column."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit, try_make_timestamp, when

from daymark.functions.attributes import string_array_literal

# Files that ship with the tz database but are not real time zones.
_EXCLUDED_ZONE_NAMES = {"Factory", "localtime", "posixrules"}


@cache
def _iana_names() -> list[str]:
    return sorted(available_timezones() - _EXCLUDED_ZONE_NAMES)


def resolve_time_zone(name: Column) -> Column:
    """Return the Spark time zone ID for an exact IANA name, or null for other values such as ``+02:00`` or ``PST``.

    Zones that the JVM does not support also return null, since they would otherwise fail the whole query.
    """
    # Java omits the IANA link ROC.
    zone_id = when(name == "ROC", "Asia/Taipei").otherwise(name)
    is_supported = try_make_timestamp(
        *(lit(part) for part in (2000, 1, 1, 0, 0, 0)), zone_id
    ).isNotNull()
    return when(
        array_contains(string_array_literal(_iana_names()), name),
        when(is_supported, zone_id),
    )
