"""Broker price messages: parse, classify, route and deduplicate.

These transforms are stateless (except ``dedup_events``) and work on batch and streaming
envelopes alike. The body is parsed once into a struct; every rule reads that struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.rules import Rule, any_null, first_match
from quotelake.schemas import (
    ACCEPTED_COLUMNS,
    BAR_COLUMNS,
    CORRUPT_FIELD,
    LINEAGE_COLUMNS,
    PARSED_BAR,
    QUARANTINE_COLUMNS,
)

ACCEPTED_INTERVAL = "5m"
ACCEPTED_SOURCE = "yfinance"

# Rejection reasons, in the order they are tested; the first match wins.
REJECTION_REASONS = [
    "MALFORMED_JSON",
    "MISSING_OR_INVALID_FIELD",
    "KEY_SYMBOL_MISMATCH",
    "UNSUPPORTED_INTERVAL",
    "UNSUPPORTED_SOURCE",
    "NON_POSITIVE_PRICE",
    "NEGATIVE_VOLUME",
    "INVALID_OHLC",
]

# Every bar field must be present except the optional adjusted close.
REQUIRED_FIELDS = [c for c in BAR_COLUMNS if c != "adjusted_close"]

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def parsed_body(raw_value: Column) -> Column:
    """The message body as a typed bar struct; unparseable text lands in ``corrupt_record``.

    Known fields of the wrong JSON type are null and also set ``corrupt_record``; unknown
    fields are ignored; times without a zone are read in the session zone (UTC).
    """
    return F.from_json(raw_value, PARSED_BAR, _JSON_OPTIONS)


def parse_messages(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message: lineage, the twelve bar fields and ``corrupt_record``."""
    keep = keep if keep is not None else ["kafka_topic", "kafka_partition", "kafka_offset"]
    bar = parsed_body(F.col("raw_value"))
    return envelopes.select(*keep, bar.alias("bar")).select(
        *keep, *[F.col("bar")[c].alias(c) for c in BAR_COLUMNS + [CORRUPT_FIELD]]
    )


def rejection_rules(e: Column, message_key: Column) -> list[Rule]:
    """The stream's routing rules over a parsed bar struct ``e``.

    Weaker than the batch contract on purpose: a null key never mismatches, NaN compares above
    every number (so a NaN or infinite high passes), and adjusted close is not checked.
    """
    o, h, lo, c = e["open"], e["high"], e["low"], e["close"]
    return [
        ("MALFORMED_JSON", e[CORRUPT_FIELD].isNotNull()),
        ("MISSING_OR_INVALID_FIELD", e.isNull() | any_null([e[f] for f in REQUIRED_FIELDS])),
        ("KEY_SYMBOL_MISMATCH", message_key != e["symbol"]),
        ("UNSUPPORTED_INTERVAL", e["interval"] != ACCEPTED_INTERVAL),
        ("UNSUPPORTED_SOURCE", e["source"] != ACCEPTED_SOURCE),
        ("NON_POSITIVE_PRICE", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("NEGATIVE_VOLUME", e["volume"] < 0),
        ("INVALID_OHLC", (h < o) | (h < lo) | (h < c) | (lo > o) | (lo > h) | (lo > c)),
    ]


def classify(envelopes: DataFrame) -> DataFrame:
    """Envelope columns plus the parsed ``bar`` struct and its ``rejection_reason``.

    The parse and the reason are produced by one projection behind a generator, which keeps
    the optimizer from copying the JSON parse into every later filter on the reason.
    """
    bar = parsed_body(F.col("raw_value"))
    with_bar = envelopes.select("*", F.inline(F.array(F.struct(bar.alias("bar")))))
    reason = first_match(rejection_rules(F.col("bar"), F.col("message_key")))
    return with_bar.withColumn("rejection_reason", reason)


def classify_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message with its lineage, key and first rejection reason (null = valid)."""
    return classify(envelopes).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "message_key", "rejection_reason"
    )


def accepted_projection(extra: list[str] | None = None) -> list[Column]:
    cols = [F.col("bar")[c].alias(c) for c in BAR_COLUMNS]
    cols += [F.col(c) for c in LINEAGE_COLUMNS]
    cols.append(F.to_date(F.col("bar")["event_time"]).alias("event_date"))
    cols += [F.col(c) for c in (extra or [])]
    return cols


def route_accepted(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid messages: the flattened bar as sent, lineage and the UTC ``event_date``."""
    return classified.filter(F.col("rejection_reason").isNull()).select(*accepted_projection(extra))


def route_quarantine(classified: DataFrame, quarantined_at: Column | None = None) -> DataFrame:
    """Rejected messages with untouched key and payload, reason, lineage and processing time."""
    stamp = quarantined_at if quarantined_at is not None else F.current_timestamp()
    return classified.filter(F.col("rejection_reason").isNotNull()).select(
        *[stamp.alias(c) if c == "quarantined_at" else F.col(c) for c in QUARANTINE_COLUMNS]
    )


ARRIVAL_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]


def dedup_events(accepted: DataFrame) -> DataFrame:
    """One row per ``event_id``: the first to arrive by (timestamp, partition, offset).

    A later message with the same id is dropped even when its prices differ. The filter on
    ``row_number() = 1`` lets Spark keep only each task's first row per id before the
    shuffle, so a heavily repeated id does not pile up in one task.
    """
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    return (
        accepted.withColumn("_arrival_rank", F.row_number().over(w))
        .filter(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def accepted_columns() -> list[str]:
    return list(ACCEPTED_COLUMNS)
