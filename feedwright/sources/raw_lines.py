"""Parsing raw delivered feed lines (``src_file``, ``line_no``, ``line``).

Files arrive as pipe-delimited text without a header, in CRLF or LF form,
sometimes with a byte-order mark, a header line, empty lines or junk.  Each
line is classified with column expressions only (no Python per row):

* ``skipped``: empty, or exactly the feed's header, after removing one
  trailing carriage return and, on line 1, a leading byte-order mark;
* ``bad``: the file's feed is unknown, the line has too few fields, or a
  non-empty typed field breaks its rule; the reason names the first failure;
* ``good``: everything else.  Fields beyond the layout are ignored, an
  empty field is null and any other text is kept exactly.

Typed fields are strict: whole numbers are an optional ``-`` and ASCII
digits within bigint range, money has at most two decimals and fits
decimal(18,2), times are exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import (strict_long, strict_money, strict_timestamp, strip_bom,
                                  strip_trailing_cr)


@dataclass(frozen=True)
class LineLayout:
    """Field names of one feed in file order, and the typed ones with their parser."""
    feed: str
    fields: tuple[str, ...]
    typed: tuple[tuple[str, str], ...]   # (field, kind) with kind in long, money, timestamp

    @property
    def header(self) -> str:
        return "|".join(self.fields)


LAYOUTS = {
    "customer": LineLayout("customer", ("First_NM", "Last_NM", "Act_ID", "Income", "Addr_ID"),
                           (("Act_ID", "long"), ("Income", "long"))),
    "address": LineLayout("address", ("City", "Pst_CD", "Addr_ID"), ()),
    "trandetails": LineLayout("trandetails", ("Act_ID", "Addr_ID", "Tran_Amt", "Tran_DT"),
                              (("Act_ID", "long"), ("Tran_Amt", "money"), ("Tran_DT", "timestamp"))),
}
PARSERS = {"long": strict_long, "money": strict_money, "timestamp": strict_timestamp}
NUMBER_REASONS = ("bad_act_id", "bad_income", "bad_tran_amt")
DATE_REASONS = ("bad_tran_dt",)


def _feed_of(src_file: Column) -> Column:
    return F.substring_index(src_file, "_", 1)


def _clean_text() -> Column:
    text = strip_trailing_cr(F.col("line"))
    return F.when(F.col("line_no") == 1, strip_bom(text)).otherwise(text)


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the split line, empty text as null."""
    return F.nullif(F.get(F.col("_fields"), i), F.lit(""))


def _layout_rules(layout: LineLayout) -> tuple[Column, Column]:
    """(skip condition, reason or null) for lines of one feed."""
    text = F.col("_text")
    skip = (text == "") | (text == layout.header)
    reason = F.when(F.size("_fields") < len(layout.fields), F.lit("too_few_fields"))
    for name, kind in layout.typed:
        raw = _field(layout.fields.index(name))
        reason = reason.when(raw.isNotNull() & PARSERS[kind](raw).isNull(), F.lit(f"bad_{name.lower()}"))
    return skip, reason


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``feed``, ``status`` (good, skipped, bad) and ``reason``.

    Also carries ``_fields`` (the split line) for the typed parsers.
    """
    df = (lines.withColumn("feed", _feed_of(F.col("src_file")))
          .withColumn("_text", _clean_text())
          .withColumn("_fields", F.split(F.col("_text"), r"\|", -1)))
    skip_any = F.col("_text") == ""
    reason_any = F.lit("unknown_feed")
    skip_expr = reason_expr = None
    for feed, layout in LAYOUTS.items():
        s, r = _layout_rules(layout)
        skip_expr = (F.when(F.col("feed") == feed, s) if skip_expr is None
                     else skip_expr.when(F.col("feed") == feed, s))
        reason_expr = (F.when(F.col("feed") == feed, r) if reason_expr is None
                       else reason_expr.when(F.col("feed") == feed, r))
    skip = skip_expr.otherwise(skip_any)
    reason = reason_expr.otherwise(reason_any)
    status = F.when(skip, F.lit("skipped")).when(reason.isNotNull(), F.lit("bad")).otherwise(F.lit("good"))
    return (df.withColumn("status", status)
            .withColumn("reason", F.when(F.col("status") == "bad", reason)))


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the good lines of one feed, with ``src_file`` and ``line_no``."""
    layout = LAYOUTS[feed]
    good = classify_lines(lines.where(F.col("src_file").startswith(f"{feed}_"))) \
        .where(F.col("status") == "good")
    kinds = dict(layout.typed)
    cols = []
    for i, name in enumerate(layout.fields):
        raw = _field(i)
        cols.append((PARSERS[kinds[name]](raw) if name in kinds else raw).alias(name))
    return good.select("src_file", "line_no", *cols)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be parsed: src_file, line_no, feed, reason, line."""
    return (classify_lines(lines).where(F.col("status") == "bad")
            .select("src_file", "line_no", "feed", "reason", "line"))


def quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write the bad lines to a new Parquet folder and return what was written."""
    bad_lines(lines).write.mode("errorifexists").parquet(folder)
    return lines.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(folder)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True),
    T.StructField("feed", T.StringType(), True), T.StructField("reason", T.StringType(), True),
    T.StructField("line", T.StringType(), True)])


def file_quality(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, good rows, skipped lines and bad lines by reason."""
    c = classify_lines(lines)
    status, reason = F.col("status"), F.col("reason")
    return c.groupBy("src_file").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(status == "good", 1)).alias("n_good"),
        F.count(F.when(status == "skipped", 1)).alias("n_skipped"),
        F.count(F.when(status == "bad", 1)).alias("n_bad"),
        F.count(F.when(reason == "too_few_fields", 1)).alias("n_too_few"),
        F.count(F.when(reason.isin(*NUMBER_REASONS), 1)).alias("n_bad_number"),
        F.count(F.when(reason.isin(*DATE_REASONS), 1)).alias("n_bad_date"))


# Reference SQL (DuckDB) over the feed_lines table, written from the same
# rules: one statement classifies every line, the others select from it.
def _ok_sql(kind: str, x: str) -> str:
    shape = {"long": "-?[0-9]+", "money": r"-?[0-9]+(\.[0-9]{1,2})?",
             "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"}[kind]
    cast = {"long": "BIGINT", "money": "DECIMAL(18,2)", "timestamp": "TIMESTAMP"}[kind]
    return (f"(NULLIF({x}, '') IS NULL OR (regexp_full_match({x}, '{shape}') "
            f"AND TRY_CAST({x} AS {cast}) IS NOT NULL))")


def _reason_sql(layout: LineLayout) -> str:
    parts = [f"WHEN len(f) < {len(layout.fields)} THEN 'too_few_fields'"]
    for name, kind in layout.typed:
        x = f"f[{layout.fields.index(name) + 1}]"
        parts.append(f"WHEN NOT {_ok_sql(kind, x)} THEN 'bad_{name.lower()}'")
    return "CASE " + " ".join(parts) + " END"


def _typed_sql(layout: LineLayout) -> str:
    kinds = dict(layout.typed)
    cast = {"long": "BIGINT", "money": "DECIMAL(18,2)", "timestamp": "TIMESTAMP"}
    out = []
    for i, name in enumerate(layout.fields):
        x = f"NULLIF(f[{i + 1}], '')"
        out.append(f"CAST({x} AS {cast[kinds[name]]}) AS {name}" if name in kinds else f"{x} AS {name}")
    return ", ".join(out)


CLASSIFIED_LINES_SQL = (r"""
WITH raw AS (
  SELECT src_file, line_no, line, split_part(src_file, '_', 1) AS feed,
         CASE WHEN line_no = 1
              THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM feed_lines),
split AS (SELECT *, string_split(text, '|') AS f FROM raw),
classified AS (
  SELECT *,
    CASE feed """ + " ".join(
        f"WHEN '{k}' THEN (text = '' OR text = '{v.header}')" for k, v in LAYOUTS.items()) + r"""
         ELSE text = '' END AS skipped,
    CASE feed """ + " ".join(f"WHEN '{k}' THEN {_reason_sql(v)}" for k, v in LAYOUTS.items()) + r"""
         ELSE 'unknown_feed' END AS why
  FROM split),
lines AS (
  SELECT *, CASE WHEN skipped THEN 'skipped' WHEN why IS NOT NULL THEN 'bad' ELSE 'good' END AS status,
         CASE WHEN NOT skipped THEN why END AS reason
  FROM classified)
""")


def _parse_sql(feed: str) -> str:
    return CLASSIFIED_LINES_SQL + (
        f"SELECT src_file, line_no, {_typed_sql(LAYOUTS[feed])} FROM lines "
        f"WHERE feed = '{feed}' AND status = 'good'")


PARSE_CUSTOMER_LINES_SQL = _parse_sql("customer")
PARSE_ADDRESS_LINES_SQL = _parse_sql("address")
PARSE_TRANSACTION_LINES_SQL = _parse_sql("trandetails")

QUARANTINE_BAD_LINES_SQL = CLASSIFIED_LINES_SQL + (
    "SELECT src_file, line_no, feed, reason, line FROM lines WHERE status = 'bad'")

FEED_FILE_QUALITY_SQL = CLASSIFIED_LINES_SQL + """
SELECT src_file, first(feed) AS feed, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE status = 'good') AS n_good,
       COUNT(*) FILTER (WHERE status = 'skipped') AS n_skipped,
       COUNT(*) FILTER (WHERE status = 'bad') AS n_bad,
       COUNT(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few,
       COUNT(*) FILTER (WHERE reason IN ('bad_act_id', 'bad_income', 'bad_tran_amt')) AS n_bad_number,
       COUNT(*) FILTER (WHERE reason = 'bad_tran_dt') AS n_bad_date
FROM lines GROUP BY src_file"""


# The job from raw lines: parsed good rows stand in for the three feeds.
def _feed_cte(name: str, feed: str) -> str:
    return (f"{name} AS (SELECT {_typed_sql(LAYOUTS[feed])} FROM lines "
            f"WHERE feed = '{feed}' AND status = 'good')")


PARSED_FEEDS_SQL = CLASSIFIED_LINES_SQL + ", " + ", ".join(
    _feed_cte(n, f) for n, f in (("cust_feed", "customer"), ("addr_feed", "address"),
                                 ("tran_feed", "trandetails")))
