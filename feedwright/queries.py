"""Named jobs over a folder of feed tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that persist state (Parquet outputs, keyed tables, commit logs) write
it to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright import session
from feedwright.operators.joins import enrich_transactions as _enrich
from feedwright.operators.joins import join_customer_address as _join_ca
from feedwright.operators import keyed
from feedwright.plans import arrivals, as_of, customers, drift, job, quality, reconciliation, report, upkeep
from feedwright.sources import raw_lines
from feedwright.sources.feeds import Feeds, load_feeds, read_feed, read_table


def _prepare(spark: SparkSession) -> SparkSession:
    return session.tune(spark)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table of the folder's three feeds (all batches)."""
    f = load_feeds(_prepare(spark), folder)
    return _enrich(f.customers, f.addresses, f.transactions)


# ---- enrichment and the monthly report --------------------------------------

def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, addresses and transactions joined into the enriched table."""
    return enriched(spark, folder)


def join_customer_address(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their addresses, null keys dropped."""
    f = load_feeds(_prepare(spark), folder)
    return _join_ca(f.customers, f.addresses)


def monthly_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows where the city's running monthly spend is exactly 1000."""
    f = load_feeds(_prepare(spark), folder)
    return report.monthly_spend_report_from_feeds(f.customers, f.addresses, f.transactions)


def monthly_spend_report_banded(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report over customers with income 100 to 150 only."""
    f = load_feeds(_prepare(spark), folder)
    return report.monthly_spend_report_from_feeds(f.customers, f.addresses, f.transactions,
                                                  income_band=report.INCOME_BAND)


def running_spend_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched row with Month and its running city-month spend."""
    f = load_feeds(_prepare(spark), folder)
    out = report.running_spend_from_feeds(f.customers, f.addresses, f.transactions)
    return out.select("First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD", "Tran_Amt",
                      "Tran_DT", "Month", "Monthly_Spent")


def city_month_threshold_crossing(spark: SparkSession, folder: str) -> DataFrame:
    """First first-name per city and month at which running spend reaches 1000."""
    f = load_feeds(_prepare(spark), folder)
    return report.threshold_crossing_from_feeds(f.customers, f.addresses, f.transactions)


def income_band_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with income 100 to 150."""
    return report.income_band_slice(enriched(spark, folder))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 report rows in a fixed total order."""
    return report.report_preview(monthly_spend_report(spark, folder))


def enriched_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 enriched rows in a fixed total order."""
    return report.report_preview(enriched(spark, folder))


def select_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows in report layout with their Month."""
    return report.select_report_columns(enriched(spark, folder))


def city_month_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, rows and distinct accounts per city and calendar month."""
    return report.city_month_spend_totals(enriched(spark, folder))


def city_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Spend by city and month of year with subtotals and a grand total."""
    return report.city_month_rollup(enriched(spark, folder))


def top_spenders_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-spending accounts per city."""
    return report.top_spenders_per_city(enriched(spark, folder))


# ---- feed checks ---------------------------------------------------------------

def feed_key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, dropped for null keys and kept per feed."""
    f = load_feeds(_prepare(spark), folder)
    return quality.feed_key_validation(f.customers, f.addresses, f.transactions)


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated transaction rows with their copy count."""
    t = read_feed(_prepare(spark), folder, "transactions", with_load_batch=True)
    return quality.duplicate_transactions(t)


def address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Address ids listed more than once."""
    return quality.address_conflicts(read_feed(_prepare(spark), folder, "addresses"))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of accounts no customer record has."""
    spark = _prepare(spark)
    return quality.orphan_transactions(read_feed(spark, folder, "transactions", True),
                                       read_feed(spark, folder, "customers"))


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts without any transaction."""
    spark = _prepare(spark)
    return quality.dormant_accounts(read_feed(spark, folder, "customers"),
                                    read_feed(spark, folder, "transactions"))


def address_mismatch_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions booked to an address their account never had."""
    spark = _prepare(spark)
    return quality.address_mismatch_transactions(read_feed(spark, folder, "transactions", True),
                                                 read_feed(spark, folder, "customers"))


def address_id_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction address ids matching only after trimming and upper-casing."""
    spark = _prepare(spark)
    return quality.address_id_near_misses(read_feed(spark, folder, "transactions"),
                                          read_feed(spark, folder, "addresses"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions delivered more than a day after they happened."""
    spark = _prepare(spark)
    return quality.late_arrivals(read_feed(spark, folder, "transactions", True),
                                 read_table(spark, folder, "feed_batches"))


def feed_batch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed for every delivery batch."""
    spark = _prepare(spark)
    f = load_feeds(spark, folder, with_load_batch=True)
    return quality.feed_batch_completeness(read_table(spark, folder, "feed_batches"),
                                           f.customers, f.addresses, f.transactions)


def first_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """First names equal up to accents, case and outer spaces."""
    return quality.first_name_variants(read_feed(_prepare(spark), folder, "customers"))


# ---- accounts ------------------------------------------------------------------


# ---- customers -----------------------------------------------------------------

def customer_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivered record per account, merged into a customer master."""
    spark = _prepare(spark)
    master = customers.CustomerMaster(spark, session.new_work_dir(spark, "customer_master"))
    master.merge(read_feed(spark, folder, "customers", True))
    return master.current()


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history with validity ranges."""
    return customers.customer_history_scd2(read_feed(_prepare(spark), folder, "customers", True))


def customer_address_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each move of an account to another address."""
    return customers.customer_address_moves(customer_history_scd2(spark, folder))


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped into households by shared addresses."""
    return customers.household_clusters(read_feed(_prepare(spark), folder, "customers"))


def household_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and transactions per household."""
    spark = _prepare(spark)
    h = customers.household_clusters(read_feed(spark, folder, "customers"))
    return customers.household_spend_totals(h, read_feed(spark, folder, "transactions"))


def enrich_with_distinct_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment after removing exact repeats from each feed."""
    from feedwright.operators.cleaning import distinct_rows
    from feedwright.schemas import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
    f = load_feeds(_prepare(spark), folder)
    return _enrich(distinct_rows(f.customers, CUSTOMER_COLUMNS),
                   distinct_rows(f.addresses, ADDRESS_COLUMNS),
                   distinct_rows(f.transactions, TRANSACTION_COLUMNS))


# ---- raw delivered lines ---------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(_prepare(spark), folder, "feed_lines")


def parse_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer rows from raw customer feed lines."""
    return raw_lines.parse_lines(_lines(spark, folder), "customer")


def parse_address_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed address rows from raw address feed lines."""
    return raw_lines.parse_lines(_lines(spark, folder), "address")


def parse_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows from raw transaction feed lines."""
    return raw_lines.parse_lines(_lines(spark, folder), "trandetails")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable lines with their reason, written to a quarantine folder."""
    out = session.new_work_dir(spark, "quarantine")
    return raw_lines.quarantine(_lines(spark, folder), out)


def feed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: good, skipped and bad lines by reason."""
    return raw_lines.file_quality(_lines(spark, folder))


def etl_from_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw lines: parse, quarantine, enrich, write, report."""
    lines = _lines(spark, folder)
    work = session.new_work_dir(spark, "etl_from_raw_lines")
    raw_lines.quarantine(lines, f"{work}/quarantine")
    feeds = Feeds(*(raw_lines.parse_lines(lines, f).drop("src_file", "line_no")
                    for f in ("customer", "address", "trandetails")))
    written = job.write_enriched(_enrich(feeds.customers, feeds.addresses, feeds.transactions),
                                 f"{work}/enriched")
    return report.monthly_spend_report(written)


# ---- enriched output and the keyed table ------------------------------------------

def write_enriched_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table written to a new Parquet folder, as read back."""
    return job.write_enriched(enriched(spark, folder), session.new_work_dir(spark, "enriched"))


def row_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with a unique row key."""
    return keyed.assign_row_keys(enriched(spark, folder))


def map_families(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed enriched rows in the keyed table's column families."""
    return keyed.to_families(keyed.assign_row_keys(enriched(spark, folder)))


def keyed_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows loaded as version 1 of a new keyed table and read back."""
    table = keyed.KeyedTable(spark, session.new_work_dir(spark, "keyed"))
    job.load_keyed(enriched(spark, folder), table, 1)
    return table.read_current(use_qualifiers=False)


def _loaded_table(spark: SparkSession, folder: str) -> keyed.KeyedTable:
    """A new keyed table holding every batch of ``tran_tbl_loads``."""
    table = keyed.KeyedTable(_prepare(spark), session.new_work_dir(spark, "keyed"))
    table.write_versions(read_table(spark, folder, "tran_tbl_loads"))
    return table


def keyed_upsert_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after applying every versioned cell batch."""
    return _loaded_table(spark, folder).read_current()


AS_OF_VERSION = 400
RANGE_LOW, RANGE_HIGH = "T00-000000100", "T00-000000300"


def keyed_read_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """State of the keyed table as it stood after version 400."""
    return _loaded_table(spark, folder).read_current(as_of=AS_OF_VERSION)


def keyed_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows with keys in [T00-000000100, T00-000000300)."""
    return _loaded_table(spark, folder).read_current(key_filter=keyed.key_range(RANGE_LOW, RANGE_HIGH))


def keyed_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted or updated since version 400."""
    both = _loaded_table(spark, folder).read_two_states(AS_OF_VERSION)
    return keyed.change_feed(both)


def keyed_table_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-batch rows set aside while loading every batch into the keyed
    table: rows without a key, and every row of a (key, version) written with
    conflicting values, with the reason and the version."""
    return keyed.flat_rejects(_loaded_table(spark, folder).rejects())


def keyed_batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys written twice with different values inside one version."""
    return keyed.batch_conflicts(read_table(_prepare(spark), folder, "tran_tbl_loads"))


def keyed_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table read after compacting all versions into one."""
    table = _loaded_table(spark, folder)
    table.compact()
    return table.read_current()


def keyed_customer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after its customer cells were brought in line with the newest records."""
    return upkeep.refresh_customers(_loaded_table(spark, folder), customers.customer_latest_record(read_feed(spark, folder, "customers", True)))


ERASED_ACCOUNTS = (4100000000200, 4100000000299)


def keyed_account_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after a range of accounts was erased from it and from the enriched folder."""
    table, uri = _loaded_table(spark, folder), session.new_work_dir(spark, "enriched")
    job.write_enriched(enriched(spark, folder), uri)
    upkeep.erase_accounts(table, uri, upkeep.between(*ERASED_ACCOUNTS))
    return table.read_current()


def keyed_table_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report over the keyed table's current state."""
    state = _loaded_table(spark, folder).read_current(use_qualifiers=False)
    return report.monthly_spend_report(job.keyed_report_input(state))


def etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole batch job: feeds to enriched Parquet and keyed table, then report."""
    spark = _prepare(spark)
    work = session.new_work_dir(spark, "etl_job")
    result = job.run_etl(spark, load_feeds(spark, folder), f"{work}/enriched", f"{work}/keyed")
    return result.report


# ---- incremental processing ---------------------------------------------------------

def _batch_numbers(spark: SparkSession, folder: str) -> list[int]:
    # The delivery calendar: one row per business day.
    return [r[0] for r in read_table(spark, folder, "feed_batches").select("batch_no").collect()]


def incremental_etl_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch enrichment appended batch by batch, restartable."""
    spark = _prepare(spark)
    f = load_feeds(spark, folder, with_load_batch=True)
    inc = job.IncrementalEnrichment(spark, session.new_work_dir(spark, "incremental_etl"))
    inc.process(f.customers, f.addresses, f.transactions, _batch_numbers(spark, folder))
    return inc.read()


def monthly_report_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly report after the last delivery batch."""
    spark = _prepare(spark)
    f = load_feeds(spark, folder, with_load_batch=True)
    stored = drift.StoredReport(spark, session.new_work_dir(spark, "stored_report"))
    stored.refresh(f, _batch_numbers(spark, folder))
    return stored.read()


def enrich_transactions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction once, with the records in force when it happened."""
    f = load_feeds(_prepare(spark), folder, with_load_batch=True)
    return as_of.enrich_as_of(f.customers, f.addresses, f.transactions, read_table(spark, folder, "feed_batches"))


def waiting_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that came before their customer or address record, and when each was released."""
    f = load_feeds(_prepare(spark), folder, with_load_batch=True)
    held = arrivals.HeldTransactions(spark, session.new_work_dir(spark, "held_transactions"))
    held.run(f, arrivals.last_delivery(f))
    return held.all()


def daily_keyed_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts that each delivery batch adds to the keyed table."""
    f = load_feeds(_prepare(spark), folder, with_load_batch=True)
    loads = arrivals.DailyLoads(spark, session.new_work_dir(spark, "daily_loads"))
    loads.run(f, _batch_numbers(spark, folder))
    return loads.totals()


def report_drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each delivery batch adds to the monthly report or removes from it."""
    f = load_feeds(_prepare(spark), folder, with_load_batch=True)
    return drift.report_drift(f, _batch_numbers(spark, folder))


def enrichment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every delivered transaction, checked against the written enriched table."""
    f = load_feeds(_prepare(spark), folder, with_load_batch=True)
    outcomes = session.materialize(reconciliation.transaction_outcomes(f.customers, f.addresses, f.transactions), "outcomes")
    reconciliation.write_reconciled(enriched(spark, folder), session.new_work_dir(spark, "enriched"), outcomes)
    return outcomes


# ---- single operators of the job, exposed on their own ------------------------------

def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed read from Parquet with its fixed schema."""
    return read_feed(_prepare(spark), folder, "transactions", with_load_batch=True)


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction feed rows whose keys (Act_ID, Addr_ID) are both present."""
    from feedwright.operators.cleaning import require_keys as _require
    from feedwright.schemas import TRANSACTION_KEYS
    return _require(read_feed(_prepare(spark), folder, "transactions", True), TRANSACTION_KEYS)


def filter_expression(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report with its filter given as a SQL predicate string."""
    f = load_feeds(_prepare(spark), folder)
    return report.monthly_spend_report_from_feeds(f.customers, f.addresses, f.transactions,
                                                  keep="Monthly_Spent = 1000")


def stored_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-table dates: the stored text, the timestamp it names (null when
    malformed) and its month number, per key of the current state."""
    from feedwright.functions import month_of_year, strict_timestamp
    state = _loaded_table(spark, folder).read_current()
    ts = strict_timestamp("Tran_DT")
    return state.select("key", "Tran_DT", ts.alias("Tran_TS"), month_of_year(ts).alias("Month"))
