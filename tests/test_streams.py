"""Streaming ingestion: input split over several arrivals, a stop and restart, a re-delivered file."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from cellarlens.operators.merge import current_purchases
from cellarlens.plans import pages_sql, streams
from tests.oracle import assert_same, data_dir, duck


def _split(table, parts):
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def test_arrivals_resume_when_lines_land_before_or_after_exports(spark, tmp_path):
    base, table_dir = data_dir("odd"), str(tmp_path / "table")
    lines = _split(pq.read_table(f"{base}/purchase_lines.parquet"), 2)
    exports = _split(pq.read_table(f"{base}/exports.parquet"), 2)
    for i in (0, 1):
        for name, part in (("purchase_lines", lines[i]), ("exports", exports[1 - i])):
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(part, tmp_path / f"{name}.parquet" / f"part-{i}.parquet")
        arrivals = streams.export_arrivals(spark, str(tmp_path), table_dir)
    assert_same(arrivals, duck(base), pages_sql.EXPORT_ARRIVALS_SQL)
