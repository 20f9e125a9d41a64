"""Stable record identities.

A bar is identified by source, symbol, interval and UTC time; an observation by source,
series, date and vintage. Prices, values and ingestion time never enter an id, so a re-sent
or corrected record keeps its id while a revision (a new vintage) gets a new one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss+00:00``, with ``.ffffff`` only for non-zero micros.

    This is the ISO form a Python ``datetime.isoformat()`` gives for a UTC instant. The
    session time zone must be UTC (``quotelake.session.prepare``).
    """
    seconds = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    fraction = F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit(""))
    return F.concat(seconds, fraction, F.lit("+00:00"))


def _sha256_of_parts(*parts: Column) -> Column:
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(part)
    # concat is null when any part is null, so a missing part gives a null id.
    return F.sha2(F.concat(*pieces), 256)


def price_event_id(source: Column, symbol: Column, interval: Column, event_time: Column) -> Column:
    """SHA-256 hex of ``source|symbol|interval|UTC ISO time``; null if any part is null."""
    return _sha256_of_parts(source, symbol, interval, iso_utc_text(event_time))


def observation_id(source: Column, series_id: Column, observation_date: Column,
                   realtime_start: Column, realtime_end: Column) -> Column:
    """SHA-256 hex of ``source|SERIES|DATE|START|END`` with ISO dates; null if any is null."""
    fmt = "yyyy-MM-dd"
    return _sha256_of_parts(
        source,
        series_id,
        F.date_format(observation_date, fmt),
        F.date_format(realtime_start, fmt),
        F.date_format(realtime_end, fmt),
    )
