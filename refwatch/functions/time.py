"""Time functions: UTC instants, local wall-clock times and ISO text.

Instants are Spark ``timestamp`` values. Local times are ``timestamp_ntz``
wall-clock values. The conversions here do not depend on the session time
zone: an instant becomes its UTC wall clock through its epoch microseconds,
and ``convert_timezone`` then moves that wall clock into a named zone with the
zone's own daylight-saving rules. An unknown zone name fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Jakarta"



def _epoch_ntz() -> Column:
    # Text, because a Python datetime would be read in the zone of the driver's operating system.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())


def instant_of_utc_wall_clock(wall: Column | str) -> Column:
    """The instant whose UTC wall clock is ``wall`` (the inverse of utc_wall_clock)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(wall)))


def localize(wall_utc: Column | str, zone: Column | str, keep_on_null_zone: bool = True) -> Column:
    """Read a wall-clock time as UTC and show it in ``zone``.

    With ``keep_on_null_zone`` a null zone leaves the value unchanged; otherwise
    the result is null. An unknown zone name raises at run time.
    """
    wall = _col(wall_utc)
    shifted = F.convert_timezone(F.lit("UTC"), _col(zone), wall)
    return F.coalesce(shifted, wall) if keep_on_null_zone else shifted


def localize_instant(instant: Column | str, zone: Column | str, keep_on_null_zone: bool = True) -> Column:
    """An instant shown as wall-clock time in ``zone`` (UTC wall clock when the zone is null)."""
    return localize(utc_wall_clock(instant), zone, keep_on_null_zone)


def date_at_utc_midnight(date: Column | str) -> Column:
    """A date as the wall-clock value 00:00 of that day."""
    return _col(date).cast("timestamp_ntz")


def format_iso_instant(instant: Column | str) -> Column:
    """ISO-8601 UTC text: ``yyyy-MM-ddTHH:mm:ss``, then ``.`` and two to six
    fraction digits when the fraction is non-zero (trailing zeros dropped down
    to two digits), then ``Z``."""
    wall = utc_wall_clock(instant)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(wall, "SSSSSS")
    fraction = F.when(micros == "000000", F.lit("")).otherwise(F.concat(F.lit("."), F.regexp_replace(micros, "0{1,4}$", "")))
    return F.concat(base, fraction, F.lit("Z"))


_ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?Z$"


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 UTC text with 0 to 6 fraction digits and a ``Z`` suffix.

    Malformed text, such as month 13 or a missing ``Z``, fails the job instead
    of giving null; null text stays null.
    """
    t = _col(text)
    well_formed = t.rlike(_ISO_INSTANT)
    wall_text = F.concat(
        F.regexp_extract(t, _ISO_INSTANT, 1), F.lit(" "), F.regexp_extract(t, _ISO_INSTANT, 2),
        F.regexp_extract(t, _ISO_INSTANT, 3),
    )
    # An impossible date or time either raises in the cast (ANSI mode) or
    # yields null, which then raises below.
    wall = wall_text.cast("timestamp_ntz")
    checked = F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")).when(well_formed & wall.isNotNull(), wall).otherwise(
        F.raise_error(F.concat(F.lit("malformed time text: "), t)).cast("timestamp_ntz")
    )
    return instant_of_utc_wall_clock(checked)
