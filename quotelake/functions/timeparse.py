"""Provider bar times to UTC instants.

A provider time is ``yyyy-MM-dd``, optionally followed by a space and ``HH:mm:ss``, optionally
followed by an offset ``+HH:MM`` or ``-HH:MM``. An offset fixes the instant. Without one, the
wall time (midnight for a bare date) is exchange-local time and is localized with the zone's
daylight-saving rules. A wall time skipped by a clock change, or repeated by one, has no single
instant and is flagged instead of guessed, as is text of any other form.

All functions assume a UTC session time zone (``quotelake.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"

# Accepted shapes of provider time text and the length of texts that have them.
_ZONED_PATTERNS = {"yyyy-MM-dd HH:mm:ssxxx": 25, "yyyy-MM-ddxxx": 16}
_WALL_PATTERNS = {"yyyy-MM-dd HH:mm:ss": 19, "yyyy-MM-dd": 10}


def _first_parse(text: Column, patterns: dict[str, int]) -> Column:
    """The instant by the pattern whose length the text has; a failed attempt costs far more than the comparison."""
    return F.coalesce(*[F.when(F.length(text) == n, F.try_to_timestamp(text, F.lit(p))) for p, n in patterns.items()])


def localize(wall: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """The instant of a wall time in ``zone``; null when it is skipped or repeated there.

    ``wall`` is a timestamp whose UTC clock reading is the wall time.
    """
    instant = F.to_utc_timestamp(wall, zone)
    one_hour = F.expr("INTERVAL 1 HOUR")
    unique = (
        (F.from_utc_timestamp(instant, zone) == wall)
        & (F.from_utc_timestamp(instant - one_hour, zone) != wall)
        & (F.from_utc_timestamp(instant + one_hour, zone) != wall)
    )
    return F.when(unique, instant)


def provider_time(text: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Struct ``(event_time, zoned, time_error)`` for a provider time text."""
    zoned_instant = _first_parse(text, _ZONED_PATTERNS)
    wall = _first_parse(text, _WALL_PATTERNS)
    event_time = F.coalesce(zoned_instant, localize(wall, zone))
    return F.struct(
        event_time.alias("event_time"),
        F.when(zoned_instant.isNotNull(), F.lit(True)).when(wall.isNotNull(), F.lit(False)).alias("zoned"),
        event_time.isNull().alias("time_error"),
    )


def offset_text(instant: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """The zone's UTC offset at ``instant`` as ``+HH:MM`` / ``-HH:MM``."""
    seconds = (F.unix_micros(F.from_utc_timestamp(instant, zone)) - F.unix_micros(instant)) / 1000000
    total_minutes = F.abs(seconds.cast("long")) / 60
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad((total_minutes / 60).cast("long").cast("string"), 2, "0")
    minutes = F.lpad((total_minutes % 60).cast("long").cast("string"), 2, "0")
    return F.concat(sign, hours, F.lit(":"), minutes)


def provider_time_iso(text: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """``yyyy-MM-ddTHH:mm:ss±HH:MM`` keeping a given offset, else the zone's offset; null if invalid."""
    zoned_instant = _first_parse(text, _ZONED_PATTERNS)
    wall = _first_parse(text, _WALL_PATTERNS)
    clock = "yyyy-MM-dd'T'HH:mm:ss"
    given = F.concat(F.date_format(_first_parse(F.regexp_replace(text, "[+-][0-9]{2}:[0-9]{2}$", ""), _WALL_PATTERNS), clock),
                     F.regexp_extract(text, "([+-][0-9]{2}:[0-9]{2})$", 1))
    local = localize(wall, zone)
    return F.when(zoned_instant.isNotNull(), given).when(
        local.isNotNull(), F.concat(F.date_format(wall, clock), offset_text(local, zone)))


def exchange_date(instant: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Calendar date of an instant in the exchange zone."""
    return F.to_date(F.from_utc_timestamp(instant, zone))
