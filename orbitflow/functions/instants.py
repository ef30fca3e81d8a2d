"""ISO-8601 instants: parsing, formatting and whole-unit differences.

One rule is used everywhere: a text names an instant only if it reads
``yyyy-MM-ddTHH:mm:ss``, optionally a fraction of 1 to 6 digits, optionally
``Z`` or ``+hh:mm`` / ``-hh:mm``, and names a real date and time. ``Z`` and
offsets shift to UTC; text without an offset is read as UTC. Everything else
(``''``, ``'2020'``, ``'TBD'``, compact forms, month 13) has no instant.

The pattern guard matters: Spark's own parser also accepts ``'2020'``,
``'+0500'`` offsets and a space for ``T``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_zone(text) -> Column:
    """True when the text ends in ``Z`` or an offset."""
    return _col(text).rlike(ZONE_SUFFIX_PATTERN)


def parse_instant(text) -> Column:
    """Instant named by an ISO text, or NULL when it names none."""
    t = _col(text)
    utc_text = F.when(has_zone(t), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(utc_text))


def zone_flag(text) -> Column:
    """Whether an instant text carries a zone; NULL when it has no instant."""
    return F.when(parse_instant(text).isNotNull(), has_zone(text))


def trunc_div(micros: Column, unit: int) -> Column:
    """Integer division truncated toward zero, exact for any bigint."""
    return ((micros - micros % F.lit(unit)) / F.lit(unit)).cast("long")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return trunc_div(micros_between(later, earlier), MICROS_PER_SECOND)


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed whole hours from ``earlier`` to ``later``, truncated toward zero."""
    return trunc_div(micros_between(later, earlier), MICROS_PER_HOUR)


def launch_delay_seconds(date_text, static_fire_text) -> Column:
    """Launch instant minus static-fire instant in whole seconds.

    NULL when either text has no instant, or when exactly one of them carries
    a zone (the two cannot be compared then).
    """
    launch = parse_instant(date_text)
    fire = parse_instant(static_fire_text)
    comparable = has_zone(date_text) == has_zone(static_fire_text)
    return F.when(launch.isNotNull() & fire.isNotNull() & comparable,
                  seconds_between(launch, fire))


def iso_text(ts) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`` in UTC.

    The fraction is written only when it is not zero. Independent of the
    session time zone.
    """
    t = _col(ts)
    utc = F.to_utc_timestamp(t, F.current_timezone())
    micros = F.pmod(F.unix_micros(t), F.lit(MICROS_PER_SECOND))
    base = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(t.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def year_as_written(date_text) -> Column:
    """The integer formed by the first four characters of a date text."""
    return F.substring(_col(date_text), 1, 4).try_cast("int")
