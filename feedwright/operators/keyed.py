"""A versioned column-family table kept as Parquet folders.

The layout of a table under ``<root>/<namespace>/<table>``::

    data/commit=C/         rows written by commit C: key, load_version, one
                           struct per column family, clustered by key
    snapshots/commit=C/    what compaction C published: ``state``, the current
                           state, and ``rows``, every distinct row behind it
    rejects/commit=C/      rows without a key, set aside by commit C
    commits/               one small Parquet file per published commit

Writing is append-only and two-phase: a commit's rows are written to its
own folder first, and the commit becomes visible only when its record is
appended to the commit log.  A write that stops halfway leaves an unlisted
folder that readers never see; a rerun writes the same commit again.
Replaying a version appends identical rows, which count once.

A stored row writes the non-null fields of its non-null family structs for
its key at its version; a null field or struct writes nothing.  Reading
resolves the visible rows in two map-side-combined aggregates:

1. per (key, version): identical rows count once, and a key with two
   different rows in one version has that version's rows rejected
   (``min`` and ``max`` of the row struct differ);
2. per key: every cell takes the value of the highest version that wrote
   it (``max_by`` over the version, ignoring rows where the cell is null).

Because both steps combine map-side, a key rewritten thousands of times
costs one partial value per task.  Key filters are applied to the stored
rows before resolving (Parquet skips row groups); value filters must be
applied after it, or an overwritten value would come back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import length_prefixed, stored_text
from feedwright.schemas import DEFAULT_MAPPING, ENRICHED_COLUMNS, TableMapping
from feedwright.sources.sinks import path_exists

VERSION = "load_version"
COMMIT = "commit"
COMMIT_SCHEMA = T.StructType([
    T.StructField(COMMIT, T.IntegerType(), False),
    T.StructField("kind", T.StringType(), False),        # "data" or "compaction"
    T.StructField("versions", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("source", T.StringType(), True),       # the stream micro-batch it holds
    T.StructField("once", T.BooleanType(), True),        # no key occurs twice in it
])
#: How often a stored row was written.
COPIES = "copies"


# --------------------------------------------------------------------------
# Row keys and family layout
# --------------------------------------------------------------------------

KEY_PARTS = ("Act_ID", "Addr_ID", "Tran_DT", "City", "Pst_CD")


def assign_row_keys(enriched: DataFrame, chunk_rows: int = 100_000, version: str | None = None) -> DataFrame:
    """Adds a unique, non-null string ``key`` to every enriched row.

    The key is ``<parts>#<n>``: ``<parts>`` encodes account, address, time,
    city and postcode injectively (length-prefixed, ``-`` for null), and
    ``n`` numbers the rows sharing those parts, in the order of their other
    columns.  Rows that differ in any part never share a key, exact repeats
    get distinct numbers, and the same input always gives the same multiset
    of (key, row) pairs.

    The rows are shuffled once, into ranges of their key parts, before the key
    text is added.  Counting, numbering and a table clustered by key all use that
    placement.  Equal rows are counted, and written out again ``chunk_rows`` at a
    time, so a large group of copies is never held as a whole.

    With ``version``, a column that numbers loads, the parts end with it and the
    column stays, so rows of different loads never share a key.  The ranges then
    start with the version.
    """
    extra = [version] if version else []
    cols = [*ENRICHED_COLUMNS, *extra]
    ts_text = F.date_format("Tran_DT", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    prefix = F.concat_ws("|", length_prefixed("Act_ID"), length_prefixed("Addr_ID"),
                         length_prefixed(ts_text), length_prefixed("City"), length_prefixed("Pst_CD"),
                         *[length_prefixed(c) for c in extra])
    parts = [*extra, *KEY_PARTS]
    counted = enriched.select(*cols).repartitionByRange(*parts).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in cols if c not in parts]
    w = Window.partitionBy(*parts).orderBy(*[F.col(c).asc_nulls_first() for c in others]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    end = F.col("_start") + F.col("_n") - 1
    chunks = numbered.withColumn("_low", F.explode(F.sequence(F.col("_start"), end, F.lit(chunk_rows).cast("long"))))
    rows = chunks.withColumn("_i", F.explode(F.sequence(F.col("_low"), F.least(end, F.col("_low") + chunk_rows - 1))))
    return rows.select(F.concat(prefix, F.lit("#"), F.col("_i").cast("string")).alias("key"), *cols)


def _checked_cast(c: Column, name: str, to: T.DataType) -> Column:
    """Cast that fails the job instead of turning a value into null."""
    cast = c.cast(to)
    return F.when(c.isNotNull() & cast.isNull(),
                  F.raise_error(F.lit(f"value of {name} cannot be stored as {to.simpleString()}"))
                  ).otherwise(cast)


def to_families(keyed: DataFrame, mapping: TableMapping = DEFAULT_MAPPING, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flat keyed rows to ``key`` plus one struct per column family, and the ``extra`` columns.

    Timestamps are stored as ``yyyy-MM-dd HH:mm:ss`` text.  Structs are never
    null; null values stay null inside them.
    """
    fams = []
    for fam in mapping.families:
        fields = []
        for cell in mapping.family_cells(fam):
            src = F.col(cell.column)
            if isinstance(keyed.schema[cell.column].dataType, (T.TimestampType, T.TimestampNTZType)):
                src = stored_text(src)
            fields.append(_checked_cast(src, cell.column, cell.stored_type).alias(cell.qualifier))
        fams.append(F.struct(*fields).alias(fam))
    return keyed.select(F.col(mapping.key).cast("string").alias(mapping.key), *fams, *extra)


def flatten(stored: DataFrame, mapping: TableMapping = DEFAULT_MAPPING,
            use_qualifiers: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Family structs back to flat columns (a null struct gives null cells), and the ``extra`` columns."""
    cols = [F.col(f"{c.family}.{c.qualifier}").alias(c.qualifier if use_qualifiers else c.column)
            for c in mapping.cells]
    return stored.select(mapping.key, *cols, *extra)


# --------------------------------------------------------------------------
# The table
# --------------------------------------------------------------------------

@dataclass
class KeyedTable:
    """A keyed table at ``root`` (any Hadoop file system URI)."""
    spark: SparkSession
    root: str
    mapping: TableMapping = DEFAULT_MAPPING

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.mapping.namespace}/{self.mapping.table}"

    @property
    def data_dir(self) -> str:
        return f"{self.path}/data"

    @property
    def snapshot_dir(self) -> str:
        return f"{self.path}/snapshots"

    @property
    def rejects_dir(self) -> str:
        return f"{self.path}/rejects"

    @property
    def commits_dir(self) -> str:
        return f"{self.path}/commits"

    @property
    def stored_type(self) -> T.StructType:
        """Layout of stored rows: key, version and the family structs."""
        row = self.mapping.row_type
        return T.StructType([row[self.mapping.key], T.StructField(VERSION, T.IntegerType(), True)] +
                            [row[f] for f in self.mapping.families])

    # ---- commit log -------------------------------------------------------

    def commits(self) -> list[tuple[int, str, list[int]]]:
        """Published commits in order: (commit, kind, versions).  A short list,
        one entry per write job, so it is read to the driver."""
        if not path_exists(self.spark, self.commits_dir):
            return []
        rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_dir)
                .dropDuplicates([COMMIT]).collect())
        return sorted((r[COMMIT], r["kind"], list(r["versions"])) for r in rows)

    def committed_versions(self) -> list[int]:
        """Versions with at least one published row, in increasing order."""
        return sorted({v for _, kind, vs in self.commits() if kind == "data" for v in vs})

    def next_commit(self) -> int:
        done = self.commits()
        return (done[-1][0] + 1) if done else 1

    def holds(self, source: str) -> bool:
        """Whether a published commit was written from ``source``."""
        return path_exists(self.spark, self.commits_dir) and not self.spark.read.schema(COMMIT_SCHEMA) \
            .parquet(self.commits_dir).where(F.col("source") == source).isEmpty()

    def publish(self, commit: int, versions: Sequence[int], kind: str = "data", source: str | None = None,
                once: bool = False) -> None:
        """Make a staged commit visible by appending its record to the log.

        ``once`` says that no key occurs twice in the commit."""
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        record = [(int(commit), kind, sorted({int(v) for v in versions}), stamp, source, once)]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.commits_dir)

    # ---- writes -----------------------------------------------------------

    def stage(self, batches: DataFrame, commit: int, on_null_key: str = "reject", placed: bool = False) -> None:
        """Write cell batches (``key``, ``load_version``, family structs) as the
        not yet visible commit ``commit``; rerunning replaces its folder.

        Rows with a null key are set aside (``on_null_key="reject"``) or fail
        the write (``"fail"``).  Conflicts are found by reads, over all commits.
        The files split the key range, so a range scan reads few of them; rows that
        are ``placed`` already lie in such ranges and are not shuffled again.
        """
        key = self.mapping.key
        if on_null_key == "fail":
            batches = batches.withColumn(key, F.when(F.col(key).isNull(), F.raise_error(
                F.lit("null row key"))).otherwise(F.col(key)))
        rows = batches.select(*[F.col(f.name).cast(f.dataType) for f in self.stored_type.fields])
        self._write_by_key(rows.where(F.col(key).isNotNull()), f"{self.data_dir}/{COMMIT}={commit}", placed)
        if on_null_key == "reject":
            rows.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key")) \
                .write.mode("overwrite").parquet(f"{self.rejects_dir}/{COMMIT}={commit}")

    def _write_by_key(self, rows: DataFrame, path: str, placed: bool = False) -> None:
        """Write rows in files that each hold one range of keys; the versions of
        a key that is rewritten very often may fill several."""
        order = [c for c in (self.mapping.key, VERSION) if c in rows.columns]
        ranges = rows if placed else rows.repartitionByRange(*order)
        ranges.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)

    def write_versions(self, batches: DataFrame, on_null_key: str = "reject",
                       versions: Sequence[int] | None = None) -> int:
        """Stage and publish ``batches`` as one commit; returns the commit number.

        ``versions`` lists the versions the batches hold when the caller knows
        them; otherwise they are read from the (short) version column.
        """
        commit = self.next_commit()
        self.stage(batches, commit, on_null_key)
        if versions is None:
            versions = [r[0] for r in batches.select(VERSION).distinct().collect()]
        self.publish(commit, versions)
        return commit

    def load_versions(self, batches: DataFrame, versions_per_commit: int = 1) -> list[int]:
        """Apply the versions that are not published yet, in increasing order and
        ``versions_per_commit`` per commit; returns the versions published by
        this call.  Rerunning after a stop loads what is missing, also a version
        older than the last published one; a version staged but not published
        is written again in full."""
        done = set(self.committed_versions())
        todo = sorted(r[0] for r in batches.select(VERSION).distinct().collect() if r[0] not in done)
        published: list[int] = []
        for i in range(0, len(todo), versions_per_commit):
            chunk = todo[i:i + versions_per_commit]
            commit = self.next_commit()
            self.stage(batches.where(F.col(VERSION).isin(chunk)), commit)
            self.publish(commit, chunk)
            published.extend(chunk)
        return published

    def write_flat(self, keyed_rows: DataFrame, version: int, once: bool = False) -> int:
        """Load flat keyed rows (mapping columns plus ``key``) as one version;
        a null key fails the write.

        ``once`` is for rows that come from :func:`assign_row_keys`: no key occurs
        twice, and they lie in ranges of their keys.
        """
        stored = to_families(keyed_rows, self.mapping).withColumn(VERSION, F.lit(version).cast("int"))
        commit = self.next_commit()
        self.stage(stored, commit, on_null_key="fail", placed=once)
        self.publish(commit, [version], once=once)
        return commit

    # ---- reads ------------------------------------------------------------

    def _compaction(self) -> int | None:
        """The last published compaction's commit."""
        return max((c for c, kind, _ in self.commits() if kind == "compaction"), default=None)

    def stores_state(self) -> bool:
        """Whether the stored rows are the current state as they stand: one
        commit, in which no key occurs twice."""
        if not path_exists(self.spark, self.commits_dir):
            return False
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_dir).select(COMMIT, "kind", "once").distinct()
        first = log.limit(2).collect()
        return len(first) == 1 and first[0]["kind"] == "data" and bool(first[0]["once"])

    def _fresh(self, base: int | None) -> DataFrame | None:
        """Rows of the data commits after ``base``, each with one copy."""
        ids = [c for c, kind, _ in self.commits() if kind == "data" and (base is None or c > base)]
        if not ids:
            return None
        schema = T.StructType(self.stored_type.fields + [T.StructField(COMMIT, T.IntegerType())])
        return (self.spark.read.schema(schema).parquet(self.data_dir).where(F.col(COMMIT).isin(ids))
                .drop(COMMIT).withColumn(COPIES, F.lit(1).cast("long")))

    def _compacted(self, base: int) -> DataFrame:
        """The distinct rows that compaction ``base`` kept, with their copies."""
        schema = T.StructType(self.stored_type.fields + [T.StructField(COPIES, T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.snapshot_dir}/{COMMIT}={base}/rows")

    def _stored(self, as_of: int | None, key_filter: Column | None) -> DataFrame | None:
        """Visible stored rows (key, load_version, families, copies) up to ``as_of``."""
        base = self._compaction()
        stored = self._fresh(base)
        if base is not None:
            stored = self._compacted(base) if stored is None else stored.unionByName(self._compacted(base))
        if stored is not None and as_of is not None:
            stored = stored.where(F.col(VERSION) <= as_of)
        if stored is not None and key_filter is not None:
            stored = stored.where(key_filter)
        return stored

    def _applied(self, stored: DataFrame) -> DataFrame:
        """One row per applied (key, version): exact repeats once, conflicting
        versions of a key dropped."""
        key = self.mapping.key
        fams = list(self.mapping.families)
        body = F.struct(*[F.col(f) for f in fams])
        groups = stored.groupBy(key, VERSION).agg(F.min(body).alias("_lo"), F.max(body).alias("_hi"))
        return (groups.where(F.col("_lo").eqNullSafe(F.col("_hi")))
                .select(key, VERSION, *[F.col(f"_lo.{f}").alias(f) for f in fams]))

    def _cells(self, applied: DataFrame, use_qualifiers: bool) -> tuple[DataFrame, list[str]]:
        names = [c.qualifier if use_qualifiers else c.column for c in self.mapping.cells]
        cells = applied.select(self.mapping.key, VERSION,
                               *[F.col(f"{c.family}.{c.qualifier}").alias(n)
                                 for c, n in zip(self.mapping.cells, names)])
        return cells, names

    def _empty_state(self, use_qualifiers: bool) -> DataFrame:
        fields = [T.StructField(self.mapping.key, T.StringType(), True)] + [
            T.StructField(c.qualifier if use_qualifiers else c.column, c.stored_type, True)
            for c in self.mapping.cells]
        return self.spark.createDataFrame([], T.StructType(fields))

    def read_current(self, as_of: int | None = None, key_filter: Column | None = None,
                     use_qualifiers: bool = True) -> DataFrame:
        """The table's state: one row per key with at least one applied row,
        each cell from the highest applied version (``<= as_of``) that wrote it.

        ``key_filter`` is a predicate on the key column only (a range scan).
        """
        base = self._compaction() if as_of is None else None
        if base is None:
            stored = self._stored(as_of, key_filter)
            if self.stores_state():
                return flatten(stored, self.mapping, use_qualifiers)
            return self._empty_state(use_qualifiers) if stored is None else self._resolve(stored, use_qualifiers)
        only = F.lit(True) if key_filter is None else key_filter
        empty = self._empty_state(use_qualifiers)
        state = self.spark.read.schema(self._empty_state(True).schema) \
            .parquet(f"{self.snapshot_dir}/{COMMIT}={base}/state").where(only).toDF(*empty.columns)
        fresh = self._fresh(base)
        if fresh is None:
            return state
        # Only keys written since the compaction are resolved again.
        fresh = fresh.where(only)
        written = fresh.select(self.mapping.key).distinct()
        again = fresh.unionByName(self._compacted(base).where(only).join(written, self.mapping.key, "left_semi"))
        return state.join(written, self.mapping.key, "left_anti").unionByName(self._resolve(again, use_qualifiers))

    def _resolve(self, stored: DataFrame, use_qualifiers: bool) -> DataFrame:
        """The newest written cells of each key in ``stored``."""
        cells, names = self._cells(self._applied(stored), use_qualifiers)
        aggs = [F.max_by(F.col(n), F.when(F.col(n).isNotNull(), F.col(VERSION))).alias(n) for n in names]
        return cells.groupBy(self.mapping.key).agg(*aggs)

    def read_two_states(self, as_of: int, use_qualifiers: bool = True) -> DataFrame:
        """Current state and the state as of version ``as_of`` in one pass.

        Columns: key, ``_in_old`` (the key had an applied row at ``as_of``),
        the current cells, and the old cells prefixed with ``old_``.  Keys
        present only in the old state are not returned.
        """
        stored = self._stored(None, None)
        if stored is None:
            raise ValueError("the table has no published version")
        cells, names = self._cells(self._applied(stored), use_qualifiers)
        old = F.col(VERSION) <= as_of
        aggs = [F.max(F.when(old, 1)).isNotNull().alias("_in_old")]
        aggs += [F.max_by(F.col(n), F.when(F.col(n).isNotNull(), F.col(VERSION))).alias(n) for n in names]
        aggs += [F.max_by(F.col(n), F.when(F.col(n).isNotNull() & old, F.col(VERSION))).alias(f"old_{n}")
                 for n in names]
        return cells.groupBy(self.mapping.key).agg(*aggs)

    def rejects(self) -> DataFrame:
        """Rows set aside by published commits, with ``reason``.

        ``null_key`` rows were kept out of the data when their commit was
        staged; ``conflict`` rows are every stored row of a (key, version)
        holding two different rows, found over all published commits as reads
        find them, so a conflict split over two commits is listed too.  A
        commit that was staged but never published sets nothing aside.
        """
        schema = T.StructType(self.stored_type.fields + [T.StructField("reason", T.StringType())])
        published = [c for c, kind, _ in self.commits() if kind == "data"]
        parts = []
        if published and path_exists(self.spark, self.rejects_dir):
            folders = T.StructType(schema.fields + [T.StructField(COMMIT, T.IntegerType())])
            parts.append(self.spark.read.schema(folders).parquet(self.rejects_dir)
                         .where(F.col(COMMIT).isin(published) & (F.col("reason") == "null_key"))
                         .drop(COMMIT))
        stored = self._stored(None, None)
        if stored is not None:
            key = self.mapping.key
            body = F.struct(*[F.col(f) for f in self.mapping.families])
            conflicts = (stored.groupBy(key, VERSION).agg(F.min(body).alias("_lo"), F.max(body).alias("_hi"))
                         .where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, VERSION))
            parts.append(stored.join(conflicts, [key, VERSION], "left_semi")
                         .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES))))
                         .drop(COPIES, "copy").withColumn("reason", F.lit("conflict")))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return out.select(*schema.fieldNames())

    # ---- compaction -------------------------------------------------------

    def compact(self) -> int:
        """Write the current state as one snapshot and retire older commits.

        The snapshot is written in full before its commit record is
        published; until then readers keep reading the older commits,
        afterwards the snapshot plus later commits, never a mix.  Beside the
        state it keeps every distinct row with its version: a row that arrives
        late may be older than a stored cell, repeat an applied row, or make
        its version a conflict, which brings older cells back.  Retired
        folders are no longer read; removing them is left to storage
        housekeeping.
        """
        versions = self.committed_versions()
        if not versions:
            raise ValueError("nothing to compact")
        commit = self.next_commit()
        folder = f"{self.snapshot_dir}/{COMMIT}={commit}"
        columns = self.stored_type.fieldNames()
        self._write_by_key(self._stored(None, None).groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)), f"{folder}/rows")
        self._write_by_key(self.read_current(), f"{folder}/state")
        self.publish(commit, versions, kind="compaction")
        return commit


def key_range(lo: str, hi: str, key: str = "key") -> Column:
    """``lo <= key < hi`` compared by bytes (Spark's binary string order)."""
    return (F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi))


def change_feed(two_states: DataFrame, mapping: TableMapping = DEFAULT_MAPPING) -> DataFrame:
    """Keys inserted or updated between two states (see :meth:`KeyedTable.read_two_states`).

    ``change_type`` is ``insert`` for keys absent from the old state and
    ``update`` when any cell differs (null equals null); cells are the new
    state's values.
    """
    names = [c.qualifier for c in mapping.cells]
    differs = None
    for n in names:
        d = ~F.col(n).eqNullSafe(F.col(f"old_{n}"))
        differs = d if differs is None else differs | d
    change = F.when(~F.col("_in_old"), F.lit("insert")).when(differs, F.lit("update"))
    return (two_states.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select(mapping.key, "change_type", *names))


def flat_rejects(rejects: DataFrame, mapping: TableMapping = DEFAULT_MAPPING) -> DataFrame:
    """Rejected rows as key, version, reason and flat cells."""
    cells = [F.col(f"{c.family}.{c.qualifier}").alias(c.qualifier) for c in mapping.cells]
    return rejects.select(mapping.key, VERSION, "reason", *cells)


def batch_conflicts(batches: DataFrame, key: str = "key") -> DataFrame:
    """(key, version) groups holding two or more different rows.

    ``n_variants`` counts distinct rows (all columns, null equals null).  The
    distinct count is planned as two aggregates, both combined map-side.
    """
    body = F.struct(*[F.col(c) for c in batches.columns])
    rows = batches.where(F.col(key).isNotNull())
    per_row = rows.groupBy(key, VERSION, body.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key, VERSION)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") >= 2))


# Reference SQL (DuckDB) for reading cell batches of the ``tran_tbl_loads``
# table: repeats once, conflicting (key, version) groups rejected, newest
# written cell per key.  ``{upto}`` limits the versions read.
APPLIED_CELLS_CTE = """
rows AS (SELECT DISTINCT key, load_version, Customer, Address, Tran FROM tran_tbl_loads
         WHERE key IS NOT NULL AND load_version <= {upto}),
ok AS (SELECT * FROM rows WHERE (key, load_version) NOT IN
         (SELECT key, load_version FROM rows GROUP BY key, load_version HAVING COUNT(*) > 1)),
cells AS (SELECT key, load_version, Customer.First_NM AS First_NM, Customer.Last_NM AS Last_NM,
                 Customer.Income AS Income, Address.Addr_ID AS Addr_ID, Address.City AS City,
                 Address.Pst_CD AS Pst_CD, Tran.ACC_ID AS ACC_ID, Tran.Tran_Amt AS Tran_Amt,
                 Tran.Tran_DT AS Tran_DT FROM ok)
"""
_NEWEST = ", ".join(f"arg_max({c}, load_version) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                    for c in ("First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD", "ACC_ID",
                              "Tran_Amt", "Tran_DT"))
STATE_CTE = APPLIED_CELLS_CTE + f""",
state AS (SELECT key, {_NEWEST} FROM cells GROUP BY key)
"""

KEYED_STATE_SQL = "WITH " + STATE_CTE.format(upto=2 ** 31 - 1) + "SELECT * FROM state"
KEYED_STATE_AS_OF_400_SQL = "WITH " + STATE_CTE.format(upto=400) + "SELECT * FROM state"
KEYED_RANGE_SCAN_SQL = ("WITH " + STATE_CTE.format(upto=2 ** 31 - 1) +
                        "SELECT * FROM state WHERE key >= 'T00-000000100' AND key < 'T00-000000300'")
_CELL_NAMES = ("First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD", "ACC_ID", "Tran_Amt", "Tran_DT")
KEYED_CHANGE_FEED_SQL = (
    "WITH new_state AS (WITH " + STATE_CTE.format(upto=2 ** 31 - 1) + "SELECT * FROM state), "
    "old_state AS (WITH " + STATE_CTE.format(upto=400) + "SELECT * FROM state) "
    "SELECT n.key, CASE WHEN o.key IS NULL THEN 'insert' ELSE 'update' END AS change_type, " +
    ", ".join(f"n.{c}" for c in _CELL_NAMES) +
    " FROM new_state n LEFT JOIN old_state o ON n.key = o.key WHERE o.key IS NULL OR " +
    " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _CELL_NAMES))
KEYED_BATCH_CONFLICTS_SQL = """
SELECT key, load_version, SUM(n) AS n_rows, COUNT(*) AS n_variants
FROM (SELECT key, load_version, Customer, Address, Tran, COUNT(*) AS n FROM tran_tbl_loads
      WHERE key IS NOT NULL GROUP BY key, load_version, Customer, Address, Tran)
GROUP BY key, load_version HAVING COUNT(*) >= 2"""

# Rows a load of every batch sets aside: those without a key, and every row of
# a (key, version) written with two or more different rows.
KEYED_TABLE_REJECTS_SQL = """
WITH conflicts AS (SELECT key, load_version FROM (
        SELECT key, load_version, Customer, Address, Tran FROM tran_tbl_loads WHERE key IS NOT NULL
        GROUP BY key, load_version, Customer, Address, Tran)
     GROUP BY key, load_version HAVING COUNT(*) >= 2),
rejected AS (
  SELECT *, 'null_key' AS reason FROM tran_tbl_loads WHERE key IS NULL
  UNION ALL
  SELECT t.*, 'conflict' AS reason FROM tran_tbl_loads t
  JOIN conflicts c ON t.key = c.key AND t.load_version = c.load_version)
SELECT key, load_version, reason, Customer.First_NM AS First_NM, Customer.Last_NM AS Last_NM,
       Customer.Income AS Income, Address.Addr_ID AS Addr_ID, Address.City AS City,
       Address.Pst_CD AS Pst_CD, Tran.ACC_ID AS ACC_ID, Tran.Tran_Amt AS Tran_Amt,
       Tran.Tran_DT AS Tran_DT
FROM rejected"""

STORED_DATES_SQL = "WITH " + STATE_CTE.format(upto=2 ** 31 - 1) + """
SELECT key, Tran_DT,
       CASE WHEN regexp_full_match(Tran_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(Tran_DT AS TIMESTAMP) END AS Tran_TS,
       month(CASE WHEN regexp_full_match(Tran_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(Tran_DT AS TIMESTAMP) END) AS Month
FROM state"""
