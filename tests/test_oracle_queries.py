"""Each job against reference SQL in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from feedwright import queries as q
from feedwright.operators import joins
from feedwright.plans import arrivals, customers, reconciliation, report, upkeep

from .conftest import data_dir
from .oracle import assert_same_rows


from feedwright.operators import keyed as keyed_op
from feedwright.plans import job
from feedwright.sources import raw_lines

MORE_CASES = [
    (q.parse_customer_lines, raw_lines.PARSE_CUSTOMER_LINES_SQL),
    (q.parse_address_lines, raw_lines.PARSE_ADDRESS_LINES_SQL),
    (q.parse_transaction_lines, raw_lines.PARSE_TRANSACTION_LINES_SQL),
    (q.quarantine_bad_lines, raw_lines.QUARANTINE_BAD_LINES_SQL),
    (q.feed_file_quality, raw_lines.FEED_FILE_QUALITY_SQL),
    (q.etl_from_raw_lines, job.ETL_FROM_RAW_LINES_SQL),
    (q.write_enriched_parquet, joins.ENRICH_TRANSACTIONS_SQL),
    (q.keyed_upsert_batches, keyed_op.KEYED_STATE_SQL),
    (q.keyed_read_as_of, keyed_op.KEYED_STATE_AS_OF_400_SQL),
    (q.keyed_range_scan, keyed_op.KEYED_RANGE_SCAN_SQL),
    (q.keyed_change_feed, keyed_op.KEYED_CHANGE_FEED_SQL),
    (q.keyed_batch_conflicts, keyed_op.KEYED_BATCH_CONFLICTS_SQL),
    (q.keyed_table_compaction, keyed_op.KEYED_STATE_SQL),
    (q.keyed_table_monthly_report, job.KEYED_TABLE_MONTHLY_REPORT_SQL),
    (q.etl_job, report.MONTHLY_SPEND_REPORT_SQL),
    (q.incremental_etl_by_batch, job.INCREMENTAL_ETL_BY_BATCH_SQL),
    (q.monthly_report_incremental_refresh, job.MONTHLY_REPORT_INCREMENTAL_REFRESH_SQL),
    (q.waiting_transactions, arrivals.HELD_TRANSACTIONS_SQL),
    (q.daily_keyed_etl, arrivals.DAILY_LOAD_TOTALS_SQL),
    (q.enrichment_reconciliation, reconciliation.TRANSACTION_OUTCOMES_SQL),
    (q.keyed_customer_refresh, upkeep.KEYED_CUSTOMER_REFRESH_SQL),
    (q.keyed_account_erasure, upkeep.KEYED_ACCOUNT_ERASURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job_fn,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_stateful_job_matches_sql(spark, folder, job_fn, sql):
    path = data_dir(folder)
    assert_same_rows(job_fn(spark, path), path, sql)
