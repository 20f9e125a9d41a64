"""Declared schemas of every table the jobs read or write.

Nothing is inferred: an all-null column or an empty output keeps its types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Keyed broker message with its lineage, as landed or read from the topic.
ENVELOPE = _struct(
    ("message_key", S),
    ("raw_value", S),
    ("kafka_topic", S),
    ("kafka_partition", I),
    ("kafka_offset", L),
    ("kafka_timestamp", TS),
)

LINEAGE_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]

# The twelve fields of a price bar, in serialized order.
BAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("symbol", S),
    ("interval", S),
    ("event_time", TS),
    ("open", D),
    ("high", D),
    ("low", D),
    ("close", D),
    ("adjusted_close", D),
    ("volume", L),
    ("source", S),
    ("ingested_at", TS),
    ("event_id", S),
]
BAR_COLUMNS = [name for name, _ in BAR_FIELDS]
BAR = _struct(*BAR_FIELDS)

# Message body schema: the bar plus the parser's corrupt-record slot.
CORRUPT_FIELD = "corrupt_record"
PARSED_BAR = _struct(*BAR_FIELDS, (CORRUPT_FIELD, S))

# Accepted stream rows: the bar, its broker lineage and the UTC event date.
ACCEPTED = _struct(*BAR_FIELDS, ("kafka_topic", S), ("kafka_partition", I), ("kafka_offset", L),
                   ("kafka_timestamp", TS), ("event_date", DT))
ACCEPTED_COLUMNS = [f.name for f in ACCEPTED.fields]

# Quarantined stream rows: untouched payload, first reason, lineage, processing time.
QUARANTINE = _struct(
    ("message_key", S),
    ("raw_value", S),
    ("rejection_reason", S),
    ("kafka_topic", S),
    ("kafka_partition", I),
    ("kafka_offset", L),
    ("kafka_timestamp", TS),
    ("quarantined_at", TS),
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]

# Normalized economic observation.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("series_id", S),
    ("observation_date", DT),
    ("value", D),
    ("realtime_start", DT),
    ("realtime_end", DT),
    ("source", S),
    ("ingested_at", TS),
    ("observation_id", S),
]
OBSERVATION_COLUMNS = [name for name, _ in OBSERVATION_FIELDS]

# Provider series document: series id -> metadata and observations. Every leaf is read as
# text, so a number where text was expected (or the reverse) never hides a whole document.
SERIES_METADATA = _struct(
    ("id", S),
    ("realtime_start", S),
    ("realtime_end", S),
    ("title", S),
    ("observation_start", S),
    ("observation_end", S),
    ("frequency", S),
    ("frequency_short", S),
    ("units", S),
    ("units_short", S),
    ("seasonal_adjustment", S),
    ("seasonal_adjustment_short", S),
    ("last_updated", S),
    ("notes", S),
    ("popularity", S),
)
SERIES_OBSERVATION = _struct(("realtime_start", S), ("realtime_end", S), ("date", S), ("value", S))
SERIES_ENTRY = _struct(("metadata", SERIES_METADATA),
                       ("observations", T.ArrayType(SERIES_OBSERVATION, True)))
SERIES_DOCUMENT = T.MapType(S, SERIES_ENTRY, True)

# Snapshot manifest as stored.
AUDIT_COUNTS = _struct(("market_prices", L), ("economic_observations", L))
AUDIT = _struct(
    ("run_id", S),
    ("as_of", S),
    ("counts", AUDIT_COUNTS),
    ("objects", T.MapType(S, S, True)),
)

# Landed input tables.
EXPORT_LINES = _struct(("file_path", S), ("line_no", I), ("line", S))
SERIES_DOCUMENTS = _struct(("doc_path", S), ("fetched_at", TS), ("body", S))
SYMBOL_UNIVERSE = _struct(("symbol", S), ("sector", S))
SERIES_UNIVERSE = _struct(("series_id", S), ("description", S))
AUDIT_MANIFESTS = _struct(("version_id", S), ("object_uri", S), ("last_modified", TS), ("body", S))

TABLE_SCHEMAS = {
    "price_messages": ENVELOPE,
    "export_lines": EXPORT_LINES,
    "series_documents": SERIES_DOCUMENTS,
    "symbol_universe": SYMBOL_UNIVERSE,
    "series_universe": SERIES_UNIVERSE,
    "audit_manifests": AUDIT_MANIFESTS,
    "desk_exports": EXPORT_LINES,
    "desk_documents": SERIES_DOCUMENTS,
    "desk_symbols": SYMBOL_UNIVERSE,
    "desk_series": SERIES_UNIVERSE,
}
