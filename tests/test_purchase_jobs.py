"""Every purchase job against its reference SQL, on the regular and the odd-rows tables."""

from __future__ import annotations

import pytest

from cellarlens.plans import pages, pages_sql, purchases_sql, streams
from tests.oracle import assert_same, data_dir, duck

OTHER_JOBS = [
    (pages.read_pages, pages_sql.READ_PAGES_SQL),
    (pages.list_documents, pages_sql.LIST_DOCUMENTS_SQL),
    (pages.superseded_documents, pages_sql.SUPERSEDED_DOCUMENTS_SQL),
    (streams.export_arrivals, pages_sql.EXPORT_ARRIVALS_SQL),
    (streams.export_ingest_stream, purchases_sql.CURRENT_PURCHASES_SQL),
    (streams.daily_spend_stream, purchases_sql.DAILY_SPEND_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("job,sql", OTHER_JOBS, ids=[j.__name__ for j, _ in OTHER_JOBS])
def test_other_job_matches_sql(spark, tables, job, sql):
    base, con = tables
    assert_same(job(spark, base), con, sql)
