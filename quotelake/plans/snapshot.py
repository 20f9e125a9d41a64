"""The daily snapshot job and its parts, over landed exports, documents and universes.

For one ``as_of`` date: trailing-year daily bars of that download and observations as known
on that date, scoped to the configured universes, checked against the batch contracts and
gated before anything is written. Raw and curated datasets are written only when their
fingerprint changed, and the audit manifest is written last as the completion marker.

The scoped rows are stored in the shared checkpoint folder once, so the gate, the
fingerprints and the writes all see the same rows and a lost executor does not force the
whole lineage to be recomputed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.text import clean_identifier
from quotelake.functions.timeparse import provider_time_iso
from quotelake.operators import audit as audit_ops
from quotelake.operators import observations as obs_ops
from quotelake.operators import prices as price_ops
from quotelake.operators import scope as scope_ops
from quotelake.operators.digest import digest, digest_columns
from quotelake.session import new_work_dir, prepare, written_once
from quotelake.sinks.snapshot import (
    BLOCKED,
    MANIFEST,
    Dataset,
    EmptyDatasetError,
    SnapshotStore,
    read_manifests,
    write_curated,
    write_manifest,
    write_raw,
)
from quotelake.sources.exports import restrict_files, scan_price_exports
from quotelake.sources.series import entries_as_received, scan_series_payloads
from quotelake.tables import LANDED, Feed, read_table

DEFAULT_AS_OF = "2026-06-30"
DEFAULT_INGESTED_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# The six month-end download dates, the default list for a backfill.
DEFAULT_BACKFILL_DATES = ["2026-01-30", "2026-02-27", "2026-03-31", "2026-04-30", "2026-05-29", "2026-06-30"]

BAR_OUTPUT = ["symbol", "interval", "event_time", "open", "high", "low", "close", "adjusted_close", "volume",
              "source", "ingested_at", "event_id"]
OBSERVATION_OUTPUT = ["series_id", "observation_date", "value", "realtime_start", "realtime_end", "source",
                      "ingested_at", "observation_id"]


@dataclass
class SnapshotInputs:
    """Scoped, contract-checked rows of one or more dates, each row with its ``as_of`` and ``violations``."""

    dates: list[dt.date]
    prices: DataFrame
    observations: DataFrame
    missing: DataFrame
    raw_prices: DataFrame
    """Every provider row of the configured symbols as received, whatever its time."""

    @property
    def as_of(self) -> dt.date:
        """The date, if there is one only."""
        (day,) = self.dates
        return day

    def of(self, day: dt.date) -> SnapshotInputs:
        """The rows of one of the dates."""
        frames = (self.prices, self.observations, self.missing, self.raw_prices)
        return SnapshotInputs([day], *[f.filter(F.col("as_of") == F.lit(day)) for f in frames])


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def inputs_of_dates(spark: SparkSession, tables_dir: str, dates: list[str], ingested_at: dt.datetime = DEFAULT_INGESTED_AT,
                    store_rows: bool = False, feed: Feed = LANDED) -> SnapshotInputs:
    """Scope and check the rows of all ``dates`` in one scan of the exports and one of the documents.

    With ``store_rows`` they are computed once, stored by date and read back.
    """
    prepare(spark)
    of_dates = reduce(lambda a, b: a | b, [F.col("file_path").contains(f"as_of={d}/") for d in dates])
    scanned = scan_price_exports(restrict_files(_read(spark, tables_dir, feed.exports), price_ops.DAILY).filter(of_dates))
    symbols = _read(spark, tables_dir, feed.symbols)
    series = _read(spark, tables_dir, feed.series)
    raw = scanned.withColumn("symbol", clean_identifier(F.col("path_symbol"))).join(
        scope_ops.configured_ids(symbols, "symbol").select(F.col("id").alias("symbol")), "symbol", "left_semi")
    if store_rows:  # the bars are then typed from the stored rows, so the exports are read and matched to their headers once
        raw = written_once(raw, "snapshot-rows", "as_of")
    window = price_ops.in_trailing_year(price_ops.normalize_prices(raw, ingested_at))
    payloads = scan_series_payloads(_read(spark, tables_dir, feed.documents))
    known = obs_ops.known_on_dates(obs_ops.normalize_observations(payloads, ingested_at), dates)
    prices, obs = scope_ops.scope_rows(window, known, symbols, series)
    prices = price_ops.price_contract(prices)
    obs = obs_ops.observation_contract(obs)
    if store_rows:
        prices, obs = (written_once(rows, "snapshot-rows", "as_of") for rows in (prices, obs))
    # configured ids only: coverage can be read off the scoped rows, without another scan
    days = [dt.date.fromisoformat(d) for d in dates]
    return SnapshotInputs(days, prices, obs, scope_ops.missing_coverage(prices, obs, symbols, series, days), raw)


def snapshot_inputs(spark: SparkSession, tables_dir: str, as_of: str, ingested_at: dt.datetime = DEFAULT_INGESTED_AT,
                    store_rows: bool = False, feed: Feed = LANDED) -> SnapshotInputs:
    """Scope and check the rows of one date."""
    return inputs_of_dates(spark, tables_dir, [as_of], ingested_at, store_rows, feed)


def raw_frames(inputs: SnapshotInputs) -> dict[str, DataFrame]:
    """Provider rows as received, with the provider name and the request window, by provider."""
    window = [F.date_format(F.date_sub("as_of", price_ops.LOOKBACK_DAYS), "yyyy-MM-dd").alias("window_start"),
              F.date_format("as_of", "yyyy-MM-dd").alias("window_end")]
    market = inputs.raw_prices.select(
        "as_of", F.lit(price_ops.PROVIDER_SOURCE).alias("provider"), *window,
        "symbol", "interval", provider_time_iso(F.col("time_text")).alias("event_time"), "time_text",
        F.col("open_text").alias("open"), F.col("high_text").alias("high"), F.col("low_text").alias("low"),
        F.col("close_text").alias("close"), F.col("adj_close_text").alias("adj_close"),
        F.col("volume_text").alias("volume"),
    )
    fred = inputs.observations.select(
        "as_of", F.lit(obs_ops.PROVIDER_SOURCE).alias("provider"), *window,
        "series_key", F.col("observation_date").cast("string").alias("date"),
        F.col("realtime_start").cast("string").alias("realtime_start"),
        F.col("realtime_end").cast("string").alias("realtime_end"),
        F.col("value_text").alias("value"),
    )
    return {price_ops.PROVIDER_SOURCE: market, obs_ops.PROVIDER_SOURCE: fred}


def curated_frames(inputs: SnapshotInputs, valid_only: bool = True) -> dict[str, DataFrame]:
    prices, obs = inputs.prices, inputs.observations
    if valid_only:
        prices = prices.filter(F.size("violations") == 0)
        obs = obs.filter(F.size("violations") == 0)
    return {"market_prices": prices.select("as_of", *BAR_OUTPUT), "economic_observations": obs.select("as_of", *OBSERVATION_OUTPUT)}


# The name under which each provider's rows of the daily snapshot lie among its raw datasets.
RAW_DATASETS = {price_ops.PROVIDER_SOURCE: "prices", obs_ops.PROVIDER_SOURCE: "observations"}
Frames = dict[str, tuple[DataFrame, Callable[[DataFrame, dt.date], None]]]


def _raw_writers(store: SnapshotStore, inputs: SnapshotInputs) -> Frames:
    return {f"raw_{p}": (f, partial(write_raw, store, p, RAW_DATASETS[p])) for p, f in raw_frames(inputs).items()}


def _curated_writers(store: SnapshotStore, inputs: SnapshotInputs) -> Frames:
    return {n: (f, partial(write_curated, store, n)) for n, f in curated_frames(inputs).items()}


def _fingerprinted(frames: Frames, dates: list[dt.date]) -> dict[dt.date, dict[str, Dataset]]:
    """The datasets of every date with their fingerprints, all from one job. ``frames`` has rows with ``as_of``, and how to write one date's."""
    def dataset(name: str, day: dt.date, rows: int, value: str) -> Dataset:
        frame, write = frames[name]
        return Dataset(value, rows, lambda: write(frame.filter(F.col("as_of") == F.lit(day)).drop("as_of"), day))

    parts = [digest(f, digest_columns(f, ("ingested_at", "as_of")), ["as_of"]).select(F.lit(name).alias("name"), "as_of", "rows", "digest")
             for name, (f, _) in frames.items()]
    found = {(r["as_of"], r["name"]): r for r in reduce(DataFrame.unionByName, parts).filter(F.col("as_of").isin(dates)).collect()}
    return {day: {name: dataset(name, day, int(r["rows"]), r["digest"]) if (r := found.get((day, name))) else dataset(name, day, 0, EMPTY)
                  for name in frames} for day in dates}


EMPTY = "empty"


def write_raw_datasets(store: SnapshotStore, inputs: SnapshotInputs) -> dict[str, str]:
    """Write the raw provider snapshots of one date that changed; the status of each."""
    return store.write_changed(inputs.as_of, _fingerprinted(_raw_writers(store, inputs), inputs.dates)[inputs.as_of])


def write_curated_datasets(store: SnapshotStore, inputs: SnapshotInputs) -> dict[str, str]:
    """Write the curated datasets of one date that changed; the status of each. An empty dataset is an error."""
    datasets = _fingerprinted(_curated_writers(store, inputs), inputs.dates)[inputs.as_of]
    empty = sorted(name for name, d in datasets.items() if d.rows == 0)
    if empty:
        raise EmptyDatasetError(f"refusing to write empty curated datasets: {', '.join(empty)}")
    return store.write_changed(inputs.as_of, datasets)


def manifest_frame(spark: SparkSession, as_of: dt.date, price_rows: int, observation_rows: int) -> DataFrame:
    counts = spark.createDataFrame(
        [(as_of, price_rows, observation_rows)], "as_of date, market_prices bigint, economic_observations bigint"
    )
    return audit_ops.audit_summary(counts)


class GateFailed(RuntimeError):
    """The validation gate failed; nothing was written."""


def run_snapshots(spark: SparkSession, tables_dir: str, store: SnapshotStore, dates: list[str],
                  ingested_at: dt.datetime = DEFAULT_INGESTED_AT, feed: Feed = LANDED) -> list[tuple]:
    """The whole job for each date in ascending order on ``store``; returns ``(as_of, dataset, rows, status)`` rows.

    The rows of all dates, their gates and their fingerprints are computed together; only the decisions what to write are
    taken date by date. A blocked date writes no dataset: it withdraws the date's manifest, so that no earlier run passes
    for a complete snapshot, and stores what blocked it (``SnapshotStore.blocked_path``). Otherwise the changed
    datasets are written, and the manifest last.
    """
    inputs = inputs_of_dates(spark, tables_dir, sorted(set(dates)), ingested_at, True, feed)
    gate = {(r["as_of"], r["dataset"]): r for r in scope_ops.gate_table(inputs.prices, inputs.observations, inputs.missing, inputs.dates).collect()}
    passed = [d for d in inputs.dates if gate[d, "market_prices"]["passed"]]
    datasets = _fingerprinted(_raw_writers(store, inputs) | _curated_writers(store, inputs), passed) if passed else {}
    report = []
    for day in inputs.dates:
        price_rows, obs_rows = (int(gate[day, name]["rows"]) for name in ("market_prices", "economic_observations"))
        if day in datasets:
            manifest = manifest_frame(spark, day, price_rows, obs_rows)
            stamp = Dataset(digest(manifest, manifest.columns).first()["digest"], 1, partial(write_manifest, store, manifest, day))
            status = store.write_changed(day, datasets[day] | {MANIFEST: stamp})
        else:
            status = {}
            store.remove_manifest(day)
            one = inputs.of(day)
            scope_ops.block_reasons(one.prices, one.observations, one.missing, one.dates).drop("as_of").write.mode("overwrite").parquet(
                store.blocked_path(day))
        report += [(day, name, rows, status.get(key, BLOCKED)) for name, rows, key in (
            ("market_raw", price_rows, "raw_yfinance"), ("fred_raw", obs_rows, "raw_fred"), ("market_curated", price_rows, "market_prices"),
            ("economic_curated", obs_rows, "economic_observations"), ("audit", 1, MANIFEST))]
    return report


STATUS_SCHEMA = "as_of date, dataset string, rows bigint, status string"


def _new_store(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, new_work_dir(spark, name))


def daily_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   ingested_at: dt.datetime = DEFAULT_INGESTED_AT, store: SnapshotStore | None = None) -> DataFrame:
    """Run the daily snapshot for one date; report rows and status per dataset."""
    store = store or _new_store(spark, "snapshot")
    return spark.createDataFrame(run_snapshots(spark, tables_dir, store, [as_of], ingested_at), STATUS_SCHEMA)


def snapshot_backfill(spark: SparkSession, tables_dir: str, dates: list[str] | None = None,
                      ingested_at: dt.datetime = DEFAULT_INGESTED_AT, store: SnapshotStore | None = None,
                      feed: Feed = LANDED) -> DataFrame:
    """Run the daily snapshot for each date in ascending order on one store.

    A blocked date writes nothing and does not stop the later ones.
    """
    store = store or _new_store(spark, "backfill")
    return spark.createDataFrame(run_snapshots(spark, tables_dir, store, dates or DEFAULT_BACKFILL_DATES, ingested_at, feed), STATUS_SCHEMA)


def scope_to_universe(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trailing-window prices and point-in-time observations of configured ids only."""
    inputs = snapshot_inputs(spark, tables_dir, as_of)
    return scope_ops.scope_listing(inputs.prices, inputs.observations)


def missing_coverage(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Configured symbols and series without rows for ``as_of``."""
    return snapshot_inputs(spark, tables_dir, as_of).missing.select("kind", "id")


def batch_gate(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether the snapshot of ``as_of`` may be written, with the counts behind the decision."""
    inputs = snapshot_inputs(spark, tables_dir, as_of)
    return scope_ops.gate_table(inputs.prices, inputs.observations, inputs.missing, inputs.dates).drop("as_of")


def snapshot_block_reasons(spark: SparkSession, tables_dir: str, dates: list[str] | None = None) -> DataFrame:
    """Everything that blocks the snapshot of each date; a date without rows passes the gate."""
    inputs = inputs_of_dates(spark, tables_dir, dates or DEFAULT_BACKFILL_DATES, store_rows=True)
    return scope_ops.block_reasons(inputs.prices, inputs.observations, inputs.missing, inputs.dates).select(
        "as_of", "dataset", "code", "entity", "source_ref", "line")


def require_gate(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Raise ``GateFailed`` when the gate of ``as_of`` does not pass."""
    rows = batch_gate(spark, tables_dir, as_of).collect()
    if not rows or not rows[0]["passed"]:
        raise GateFailed(f"snapshot of {as_of} blocked: " + "; ".join(
            f"{r['dataset']}: rows={r['rows']} invalid={r['invalid_rows']} missing={r['missing_ids']}" for r in rows))


def logical_digest(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order-independent fingerprint per dataset of the scoped rows, ignoring ingestion time."""
    inputs = snapshot_inputs(spark, tables_dir, as_of)
    parts = []
    for name, frame in curated_frames(inputs, valid_only=False).items():
        d = digest(frame, digest_columns(frame, ("ingested_at", "as_of")))
        parts.append(d.select(F.lit(name).alias("dataset"), F.lit(inputs.as_of).alias("as_of"), "rows", "digest"))
    return parts[0].unionByName(parts[1])


def raw_digest(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fingerprint of each provider's raw snapshot rows and request window."""
    inputs = snapshot_inputs(spark, tables_dir, as_of)
    parts = []
    for provider, frame in raw_frames(inputs).items():
        d = digest(frame, digest_columns(frame, ("as_of",)))
        parts.append(d.select(F.lit(provider).alias("provider"), F.lit(inputs.as_of).alias("as_of"), "rows", "digest"))
    return parts[0].unionByName(parts[1])


def audit_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The manifest of ``as_of``: run id, date, scoped row counts and dataset locations."""
    inputs = snapshot_inputs(spark, tables_dir, as_of)
    kinds = inputs.prices.select(F.lit(1).alias("p"), F.lit(0).alias("o")).unionByName(
        inputs.observations.select(F.lit(0).alias("p"), F.lit(1).alias("o")))
    counts = kinds.agg(
        F.lit(inputs.as_of).alias("as_of"),
        F.coalesce(F.sum("p"), F.lit(0)).alias("market_prices"),
        F.coalesce(F.sum("o"), F.lit(0)).alias("economic_observations"),
    )
    return audit_ops.audit_summary(counts)


def write_raw_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write raw provider snapshots of ``as_of`` to a new store and read them back per provider."""
    store = _new_store(spark, "raw")
    write_raw_datasets(store, snapshot_inputs(spark, tables_dir, as_of, store_rows=True))
    parts = []
    for provider in (price_ops.PROVIDER_SOURCE, obs_ops.PROVIDER_SOURCE):
        back = spark.read.schema("as_of date, window_start string, window_end string").json(store.raw_path(provider))
        parts.append(back.groupBy("as_of").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.to_date("window_start")).alias("window_start"),
            F.max(F.to_date("window_end")).alias("window_end"),
        ).select(F.lit(provider).alias("provider"), F.to_date(F.col("as_of").cast("string")).alias("as_of"),
                 "rows", "window_start", "window_end"))
    return parts[0].unionByName(parts[1])


def raw_series_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, store: SnapshotStore | None = None) -> DataFrame:
    """Store each configured series' metadata with its observations known on ``as_of``, as received; return the rows.

    An unchanged snapshot is not rewritten.
    """
    prepare(spark)
    store = store or _new_store(spark, "series")
    configured = scope_ops.configured_ids(_read(spark, tables_dir, "series_universe"), "series_id").select(F.col("id").alias("_id"))
    entries = entries_as_received(_read(spark, tables_dir, "series_documents")).withColumn("_id", clean_identifier(F.col("series_key")))
    rows = written_once(entries.join(configured, "_id", "left_semi").select(
        "doc_path", "series_key", "metadata", obs_ops.elements_as_of(F.col("observations"), as_of).alias("observations")), "series-rows")
    day = dt.date.fromisoformat(as_of)
    stored = rows.withColumns({"window_start": F.lit((day - dt.timedelta(days=price_ops.LOOKBACK_DAYS)).isoformat()), "window_end": F.lit(as_of)})
    frames = {"series_entries": (stored.withColumn("as_of", F.lit(day)), partial(write_raw, store, obs_ops.PROVIDER_SOURCE, "series"))}
    store.write_changed(day, _fingerprinted(frames, [day])[day], in_manifest=False)
    return rows


def write_curated_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write valid scoped rows of ``as_of`` as curated Parquet and read them back per dataset."""
    store = _new_store(spark, "curated")
    write_curated_datasets(store, snapshot_inputs(spark, tables_dir, as_of, store_rows=True))
    parts = []
    for name, id_column in (("market_prices", "event_id"), ("economic_observations", "observation_id")):
        back = spark.read.parquet(store.curated_path(name))
        parts.append(back.groupBy("as_of").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(id_column).alias("distinct_ids")
        ).select(F.lit(name).alias("dataset"), "as_of", "rows", "distinct_ids"))
    return parts[0].unionByName(parts[1])


def write_audit(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the snapshot of ``as_of`` on a new store and read back the manifests written."""
    store = _new_store(spark, "audit")
    run_snapshots(spark, tables_dir, store, [as_of])
    return read_manifests(store).select(
        "as_of", "manifest_as_of", "run_id",
        F.col("counts.market_prices").alias("market_prices"),
        F.col("counts.economic_observations").alias("economic_observations"),
    )


def series_scope_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured and documented ids: whether configured, universe entries, and whether data exists."""
    from quotelake.operators.messages import classify, route_accepted
    from quotelake.sources.series import series_entries

    prepare(spark)
    lines = _read(spark, tables_dir, "export_lines")
    export_symbols = price_ops.normalize_prices(scan_price_exports(lines), DEFAULT_INGESTED_AT).select(
        F.col("symbol").alias("id"))
    stream_symbols = route_accepted(classify(_read(spark, tables_dir, "price_messages"))).select(
        clean_identifier(F.col("symbol")).alias("id")).distinct()
    documents = _read(spark, tables_dir, "series_documents")
    documented = series_entries(documents).select(clean_identifier(F.col("series_key")).alias("id"))
    observed = obs_ops.normalize_observations(scan_series_payloads(documents), DEFAULT_INGESTED_AT).select(
        F.col("series_id").alias("id"))
    return scope_ops.series_scope_report(
        _read(spark, tables_dir, "symbol_universe"), _read(spark, tables_dir, "series_universe"),
        export_symbols.unionByName(stream_symbols), documented, observed,
    )
