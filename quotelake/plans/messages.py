"""Batch jobs over the landed broker messages (``price_messages``).

Each function takes a session and the folder holding the landed tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import message_reports as reports
from quotelake.operators import messages as ops
from quotelake.plans.exports import newest_intraday_bars
from quotelake.session import prepare
from quotelake.tables import read_table


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "price_messages")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.route_accepted(ops.classify(_envelopes(spark, tables_dir)))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message body parsed into the twelve bar fields, keeping unparseable text."""
    return ops.parse_messages(_envelopes(spark, tables_dir))


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its first rejection reason, null when valid."""
    return ops.classify_messages(_envelopes(spark, tables_dir))


def route_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages flattened with lineage and UTC event date, not yet deduplicated."""
    return _accepted(spark, tables_dir)


def route_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with untouched payload, reason, lineage and the run's time."""
    return ops.route_quarantine(ops.classify(_envelopes(spark, tables_dir)))


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid bar per event id, the first message to arrive."""
    return ops.dedup_events(_accepted(spark, tables_dir))


def stream_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and key: messages accepted, duplicated or rejected by reason."""
    return reports.stream_outcome_counts(_envelopes(spark, tables_dir))


def output_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted (distinct valid ids) and quarantined (rejected messages) row counts."""
    return reports.output_counts(_envelopes(spark, tables_dir))


def list_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 kept bars by event time."""
    return reports.list_accepted(ops.dedup_events(_accepted(spark, tables_dir)))


def list_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 quarantined messages by partition and offset."""
    return reports.list_quarantine(route_quarantine(spark, tables_dir))


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and broker partition."""
    return reports.rejection_reason_counts(_envelopes(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay percentiles per symbol, to size the watermark delay."""
    return reports.arrival_delay_quantiles(_accepted(spark, tables_dir))


def approx_distinct_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accepted bars per UTC event date."""
    return reports.approx_distinct_bars(_accepted(spark, tables_dir))


def bar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct kept bars per symbol and New York trading date."""
    return reports.bar_coverage(ops.dedup_events(_accepted(spark, tables_dir)))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids re-sent with differing values."""
    return reports.duplicate_conflicts(_accepted(spark, tables_dir))


def message_id_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose sent id differs from the recomputed one."""
    return reports.message_id_mismatch(_accepted(spark, tables_dir))


def watermark_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages the 30-minute watermark drops in an hour-by-hour replay."""
    return reports.watermark_late_data(_envelopes(spark, tables_dir))


def reconcile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the streamed bars agree with the provider's newest intraday exports, per symbol and trading date."""
    return reports.reconcile_bars(newest_intraday_bars(spark, tables_dir), dedup_events(spark, tables_dir))
