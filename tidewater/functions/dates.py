"""Index date fields: parse text dates into epoch milliseconds and render them back.

A search index declares its date columns with the format
``yyyy-MM-dd HH:mm:ss||epoch_millis``: a value is either text in exactly that
pattern (read as UTC) or a whole number of milliseconds since the epoch.
Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.columns import as_column

# The date format an index mapping declares for every date column.
INDEX_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss||epoch_millis"

# Text form of a date: exactly this pattern, nothing before or after.
DATE_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Millisecond form: 1 to 15 digits with an optional minus (15 digits keeps
# every value inside the range of a timestamp).
EPOCH_MILLIS_REGEX = r"^-?[0-9]{1,15}\z"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _parsed_millis(c: Column, pattern: str) -> Column:
    return F.unix_millis(F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(pattern + " Z")))


def _digits_regex(pattern: str) -> str:
    """The texts that have the form of ``pattern``: one digit per letter, anything else as it stands."""
    parts = re.findall(r"'([^']*)'|([A-Za-z]+)|([^'])", pattern)
    return r"\A" + "".join(f"[0-9]{{{len(field)}}}" if field else re.escape(quoted or other) for quoted, field, other in parts) + r"\z"


def date_millis(text, patterns: Sequence[str] = ()) -> Column:
    """Epoch milliseconds of an index date text, NULL when NULL or invalid.

    The text branch appends an explicit ``+0000`` offset before parsing, so
    the instant is UTC whatever ``spark.sql.session.timeZone`` says.
    Impossible dates (February 30, month 13, hour 24) fail the strict parser
    and give NULL. ``patterns`` are further accepted forms made of numeric
    fields, such as ``yyyy-MM-dd``; missing fields mean the start of the day.
    """
    c = as_column(text)
    found = F.when(c.rlike(DATE_TEXT_REGEX), _parsed_millis(c, DATE_TEXT_PATTERN)).when(
        c.rlike(EPOCH_MILLIS_REGEX), c.cast("bigint")
    )
    for pattern in patterns:
        found = found.when(c.rlike(_digits_regex(pattern)), _parsed_millis(c, pattern))
    return found


def date_is_bad(text, patterns: Sequence[str] = ()) -> Column:
    """True for non-NULL text that is not a valid index date (see :func:`date_millis`)."""
    c = as_column(text)
    return c.isNotNull() & date_millis(c, patterns).isNull()


def millis_to_text(millis) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping the fraction."""
    return F.date_format(_millis_to_ntz(millis), DATE_TEXT_PATTERN)


def millis_to_date(millis) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(_millis_to_ntz(millis))


def millis_to_timestamp(millis) -> Column:
    """An instant (``timestamp``) from epoch milliseconds."""
    return F.timestamp_millis(as_column(millis))


def timestamp_millis(ts) -> Column:
    """Epoch milliseconds of an instant, for arithmetic on arrival times."""
    return F.unix_millis(as_column(ts))


def _millis_to_ntz(millis) -> Column:
    # Wall-clock UTC time as timestamp_ntz: formatting it ignores the session zone.
    return F.timestamp_add("MILLISECOND", as_column(millis), _epoch_ntz())
