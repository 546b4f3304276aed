"""Feed layouts, the enriched and report layouts, and the keyed-table mapping."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Feed columns in delivery order, with the types the job reads them as.
CUSTOMER_SCHEMA = _struct(("First_NM", STR), ("Last_NM", STR), ("Act_ID", LONG),
                          ("Income", LONG), ("Addr_ID", STR))
ADDRESS_SCHEMA = _struct(("City", STR), ("Pst_CD", STR), ("Addr_ID", STR))
TRANSACTION_SCHEMA = _struct(("Act_ID", LONG), ("Addr_ID", STR), ("Tran_Amt", MONEY),
                             ("Tran_DT", TS))

# Key columns: a row whose key is null is dropped before joining.
CUSTOMER_KEYS = ("Act_ID", "Addr_ID")
ADDRESS_KEYS = ("Addr_ID",)
TRANSACTION_KEYS = ("Act_ID", "Addr_ID")

BATCH_COLUMN = "load_batch"


def with_batch(schema: T.StructType) -> T.StructType:
    """A feed layout plus the delivery batch number."""
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, INT, True)])


CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.fieldNames())
ADDRESS_COLUMNS = tuple(ADDRESS_SCHEMA.fieldNames())
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.fieldNames())

ENRICHED_COLUMNS = ("First_NM", "Last_NM", "Act_ID", "Income", "Addr_ID", "City", "Pst_CD",
                    "Tran_Amt", "Tran_DT")
REPORT_COLUMNS = ("First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD", "Tran_Amt",
                  "Tran_DT", "Monthly_Spent")

# Text form of timestamps stored in the keyed table.
STORED_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Cell:
    """One stored cell: flat column -> family:qualifier with its stored type."""
    column: str
    family: str
    qualifier: str
    stored_type: T.DataType


@dataclass(frozen=True)
class TableMapping:
    """Where and how flat enriched rows are stored in the keyed table."""
    namespace: str = "Default"
    table: str = "TRAN_TBL"
    key: str = "key"
    cells: tuple[Cell, ...] = field(default_factory=lambda: (
        Cell("First_NM", "Customer", "First_NM", STR),
        Cell("Last_NM", "Customer", "Last_NM", STR),
        Cell("Income", "Customer", "Income", LONG),
        Cell("Addr_ID", "Address", "Addr_ID", STR),
        Cell("City", "Address", "City", STR),
        Cell("Pst_CD", "Address", "Pst_CD", STR),
        Cell("Act_ID", "Tran", "ACC_ID", LONG),
        Cell("Tran_Amt", "Tran", "Tran_Amt", MONEY),
        Cell("Tran_DT", "Tran", "Tran_DT", STR),
    ))

    @property
    def families(self) -> tuple[str, ...]:
        seen: list[str] = []
        for c in self.cells:
            if c.family not in seen:
                seen.append(c.family)
        return tuple(seen)

    def family_cells(self, family: str) -> tuple[Cell, ...]:
        return tuple(c for c in self.cells if c.family == family)

    def family_type(self, family: str) -> T.StructType:
        return _struct(*[(c.qualifier, c.stored_type) for c in self.family_cells(family)])

    @property
    def row_type(self) -> T.StructType:
        """Layout of one stored write: key plus one struct per family."""
        return T.StructType([T.StructField(self.key, STR, True)] +
                            [T.StructField(f, self.family_type(f), True) for f in self.families])


DEFAULT_MAPPING = TableMapping()

# Flat column names of the keyed table's current state, in catalog order.
KEYED_STATE_COLUMNS = ("key", "First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD",
                       "ACC_ID", "Tran_Amt", "Tran_DT")
