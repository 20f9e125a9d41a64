"""Order-independent dataset fingerprints.

Each row is written as canonical JSON (columns in name order, nulls kept) and hashed with
SHA-256. The 256-bit hash is cut into four 60-bit lanes (15 hex digits each), and each lane
is summed exactly as a decimal over all rows. The row count and the four sums are hashed
again into the 64-hex digest. Sums commute, so the digest ignores row order and
partitioning; unlike XOR, a repeated row changes it. The sums are partial aggregates, so a
digest costs one pass with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 4
LANE_HEX_DIGITS = 15

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def canonical_json(columns: Sequence[str]) -> Column:
    """Compact JSON of the given columns with keys in name order and nulls written."""
    return F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]), JSON_OPTIONS)


def row_hash(columns: Sequence[str]) -> Column:
    return F.sha2(canonical_json(columns), 256)


def _lane(h: Column, i: int) -> Column:
    piece = F.substring(h, i * LANE_HEX_DIGITS + 1, LANE_HEX_DIGITS)
    return F.conv(piece, 16, 10).cast("decimal(20,0)")


def digest(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``rows`` and a 64-hex ``digest`` of ``columns`` per ``group`` (whole frame if empty)."""
    hashed = df.select(*group, row_hash(columns).alias("_h"))
    sums = [F.sum(_lane(F.col("_h"), i)).cast("decimal(38,0)").alias(f"_s{i}") for i in range(LANES)]
    agg = hashed.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), *sums)
    combined = F.concat_ws(
        "|", F.col("rows").cast("string"), *[F.coalesce(F.col(f"_s{i}").cast("string"), F.lit("0")) for i in range(LANES)]
    )
    return agg.select(*group, "rows", F.sha2(combined, 256).alias("digest"))


def digest_columns(df: DataFrame, exclude: Sequence[str] = ("ingested_at",)) -> list[str]:
    """Every column of ``df`` except those excluded from the fingerprint."""
    return [c for c in df.columns if c not in set(exclude)]
