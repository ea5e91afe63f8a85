"""Strict text-to-value conversions and value-to-text renderings.

Spark's own casts are lenient (they trim, accept ``1e3`` forms or partial dates),
so each conversion first checks the exact text shape with a regular expression
and only then casts. Every function maps a Column to a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes, as Java regular expressions; \z is the very end of the text (Java's
# $ would also accept a final line break).
CURSOR_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
RECORD_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
EDGE_SPACE_PATTERN = r"^\s+|\s+\z"


def strip_space(c: Column) -> Column:
    """Remove white space (blanks, tabs, line breaks) from both ends."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def parse_cursor(text: Column) -> Column:
    """A saved cursor: trimmed ``yyyy-MM-dd HH:mm:ss[.ffffff]``, space or ``T``; else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(CURSOR_PATTERN),
                  F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_record_timestamp(text: Column) -> Column:
    """A record's timestamp field, exactly ``yyyy-MM-dd HH:mm:ss[.ffffff]``; else NULL."""
    return F.when(text.rlike(RECORD_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def strict_bigint(text: Column) -> Column:
    """Trimmed optional sign and ASCII digits within 64 bits; anything else is NULL.

    Rejects ``30.0``, ``50000.50``, ``1_000``, empty text and out-of-range values.
    """
    t = strip_space(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def whole_number_bigint(text: Column) -> Column:
    """Like :func:`strict_bigint` but also reads a zero fraction such as ``34.0``.

    Old exports wrote integer columns holding a NULL as floats; audits of landing
    files read those back as the integers they stood for.
    """
    t = strip_space(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN),
                  F.regexp_replace(t, r"\.0+\z", "").try_cast("bigint"))


def strict_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar date; anything else is NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(d, "yyyy-MM-dd")


def timestamp_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, plus six fraction digits when not zero."""
    text = ts.cast("timestamp_ntz").cast("string")  # not date_format, which goes through the session's time zone
    whole = F.substring_index(text, ".", 1)
    return F.when(text == whole, text).otherwise(F.concat(whole, F.lit("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")))


def value_text(c: Column, data_type: str) -> Column:
    """Render a typed employee column as message text: base 10, ISO dates, full timestamps."""
    if data_type == "date":
        return date_text(c)
    if data_type == "timestamp_ntz":
        return timestamp_text(c)
    if data_type == "string":
        return c
    return c.cast("string")


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, whatever the session's time zone."""
    seconds = F.unix_date(ts.cast("date")).cast("bigint") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def epoch_plus_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` after 1970-01-01 00:00:00."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


HOUR_MICROS = 3_600_000_000


def truncate_to(ts: Column, unit_micros: int = HOUR_MICROS) -> Column:
    """A zone-less timestamp truncated to a whole unit (an hour by default), staying zone-less.

    ``date_trunc`` goes through the session time zone; integer arithmetic on
    microseconds does not.
    """
    m = micros_since_epoch(ts)
    return epoch_plus_micros(F.floor(m / F.lit(unit_micros)) * F.lit(unit_micros))
