"""Time parsing, bucketing and labelling for UTC wall-clock timestamps.

All stored times are ``TIMESTAMP_NTZ`` values holding the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time, all extended (2024-01-01T10:17:00+02:00) or all basic
# (20240101T101700Z), optional fraction, offset Z / +hh:mm / +hhmm / +hh or
# none (meaning UTC).
ISO_DATE_TIME = (
    r"^(?:\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:[.,]\d{1,9})?)?|\d{8}T\d{4}(?:\d{2}(?:[.,]\d{1,9})?)?)"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)

WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


# The form that needs no rewriting before the cast.
_COMPLETE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})\z"
# Either form's date and minute, rewritten to the extended form before the cast, and a time without seconds.
_TO_MINUTE = r"^(\d{4})-?(\d{2})-?(\d{2})T(\d{2}):?(\d{2}):?"
_NO_SECONDS = r"(T\d{2}:\d{2}):(?=Z|[+-]|$)"
_HAS_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_log_time(text: Column, offset: str = "convert") -> Column:
    """ISO-8601 text to a UTC wall clock (``TIMESTAMP_NTZ``); null if not valid.

    Impossible dates and times (month 13, 30 February, hour 24) give null.
    ``offset="convert"`` shifts by the written offset to UTC (text without an
    offset is UTC); ``offset="drop"`` keeps the written wall clock.

    The text is checked against the strict pattern once, rewritten from basic
    to extended form, and cast; the result does not depend on the session
    time zone.
    """
    if offset not in ("convert", "drop"):
        raise ValueError("offset must be 'convert' or 'drop'")
    extended = F.regexp_replace(F.translate(text, ",", "."), _TO_MINUTE, "$1-$2-$3T$4:$5:")
    extended = F.regexp_replace(extended, _NO_SECONDS, "$1:00")
    if offset == "drop":
        wall = F.regexp_replace(extended, _HAS_OFFSET, "")
        return F.when(text.rlike(ISO_DATE_TIME), wall.try_cast("timestamp_ntz"))
    zoned = F.when(extended.rlike(_HAS_OFFSET), extended).otherwise(F.concat(extended, F.lit("Z")))
    return F.when(text.rlike(_COMPLETE), _utc_wall(text)).when(text.rlike(ISO_DATE_TIME), _utc_wall(zoned))


def _utc_wall(zoned: Column) -> Column:
    instant = zoned.try_cast("timestamp")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def day_start(t: Column) -> Column:
    """Midnight of the timestamp's day, as ``TIMESTAMP_NTZ``."""
    return F.to_date(t).cast("timestamp_ntz")


def hour_start(t: Column) -> Column:
    """The timestamp floored to its hour."""
    return F.timestamp_add("HOUR", F.hour(t), day_start(t))


def six_hour_start(t: Column) -> Column:
    """The timestamp floored to 00, 06, 12 or 18 h."""
    return F.timestamp_add("HOUR", F.floor(F.hour(t) / 6).cast("int") * 6, day_start(t))


def iso_weekday(t: Column) -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(t) + 1).cast("int")


def time_of_day_slot(t: Column, minutes: int = 10) -> Column:
    """Minute of the day floored to a multiple of ``minutes`` (which must divide 60)."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError("minutes must divide 60")
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    return (minute_of_day - F.pmod(minute_of_day, F.lit(minutes))).cast("int")


def format_slot_label(slot: Column) -> Column:
    """Minute of the day as ``HH:mm``."""
    return F.format_string("%02d:%02d", F.floor(slot / 60).cast("int"), F.pmod(slot, F.lit(60)))


def weekday_label(n: Column) -> Column:
    """1..7 to Mon..Sun."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), n)


def to_local_time(t: Column, zone: Column, zone_ok: Column | None = None) -> Column:
    """UTC wall clock to the wall clock of ``zone``, daylight saving included.

    ``zone_ok`` guards rows whose zone is not a known zone name (they give
    null instead of failing the job).
    """
    zone = F.when(zone == "ROC", F.lit("Asia/Taipei")).otherwise(zone)  # the JVM lacks this alias
    converted = F.convert_timezone(F.lit("UTC"), zone, t)
    return converted if zone_ok is None else F.when(zone_ok, converted)
