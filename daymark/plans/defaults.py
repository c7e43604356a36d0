"""Default as-of timestamps and date ranges for the predefined queries, fixed so that reruns are deterministic."""

import datetime as dt

from daymark.spec import CalendarSpec

REPORTING_AS_OF = dt.datetime(2025, 9, 15, 12)

REPORTING_SPEC = CalendarSpec(as_of=REPORTING_AS_OF)
LEGACY_REPORTING_SPEC = CalendarSpec(as_of=REPORTING_AS_OF, parity=True)
YEAR_END_SPEC = CalendarSpec(as_of=dt.datetime(2025, 12, 31))
ORDER_YEARS_SPEC = CalendarSpec(dt.date(1995, 1, 1), dt.date(2002, 12, 31))
