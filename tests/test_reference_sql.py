import os

import duckdb

from quotelake.plans import exports
from quotelake.sources.exports import STANDARDIZED_HEADERS_SQL


def test_standardized_headers_match_duckdb(spark, medium_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW export_lines AS SELECT * FROM '{os.path.join(medium_dir, 'export_lines.parquet')}'")
    expected = {r[0]: tuple(r[1:]) for r in con.execute(STANDARDIZED_HEADERS_SQL).fetchall()}
    got = {r["file_path"]: (list(r["columns"]), r["time_column"], r["has_adjusted_close"], r["has_symbol_column"],
                            r["data_lines"]) for r in exports.standardize_price_frame(spark, medium_dir).collect()}
    assert got == {k: (list(v[0]), *v[1:]) for k, v in expected.items()}
