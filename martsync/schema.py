"""Schemas of the sales tables, and the ``TableSpec`` that configures a sync."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
ID = LongType()
UNSIGNED_ID = DecimalType(20, 0)
FLAG = ShortType()
MEASURE = DoubleType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns from ``name=type`` pairs."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_unsigned_ids(schema: StructType) -> StructType:
    """Return the schema with its ID columns widened to cover the full unsigned 64-bit range."""
    return struct(
        **{
            field.name: UNSIGNED_ID if field.dataType == ID else field.dataType
            for field in schema
        }
    )


@dataclass(frozen=True)
class TableSpec:
    """The schema, business key, partitioning and sort order of a target table.

    The type of each ``content`` column also determines how source values are converted:
    ``ID``, ``UNSIGNED_ID`` and ``FLAG`` are non-negative integers, ``MEASURE`` is any number,
    ``TEXT`` is any string and ``TIME`` is a required timestamp with second precision.

    Attributes:
        content: The columns loaded from the source.
        key: The business key. Uniqueness is not enforced, so duplicates are possible.
        time_column: The timestamp column used to partition the table by month.
        sort_order: The columns that rows are sorted by within each file.
        stamp_column: The added audit column that holds the load timestamp.
        month_column: The derived partition column, ``time_column`` as ``yyyymm``.
    """

    content: StructType
    key: tuple[str, ...]
    time_column: str
    sort_order: tuple[str, ...]
    stamp_column: str = "created_at"
    month_column: str = "sale_month"

    def __post_init__(self) -> None:
        unknown_columns = {*self.key, self.time_column, *self.sort_order} - set(
            self.content.names
        )
        if unknown_columns:
            raise ValueError(
                f"Not among the content columns: {', '.join(sorted(unknown_columns))}"
            )

    @property
    def stored(self) -> StructType:
        """The stored schema: the content columns plus the load timestamp."""
        return StructType([*self.content, StructField(self.stamp_column, TIME)])

    @property
    def ids(self) -> list[str]:
        return self.columns_of(ID) + self.columns_of(UNSIGNED_ID)

    @property
    def key_ids(self) -> list[str]:
        """The business key columns that have an ID type."""
        return [name for name in self.key if name in self.ids]

    def columns_of(self, data_type: DataType) -> list[str]:
        """Return the names of the content columns of type ``data_type``."""
        return [field.name for field in self.content if field.dataType == data_type]


SALES = TableSpec(
    content=struct(
        line_id=ID,
        sold_at=TIME,
        doc_number=TEXT,
        document_id=ID,
        account_id=TEXT,
        account_name=TEXT,
        is_main=FLAG,
        status=FLAG,
        item_code=TEXT,
        item_title=TEXT,
        quantity=MEASURE,
        unit_price=MEASURE,
        unit_cost=MEASURE,
        price_total=MEASURE,
        cost_total=MEASURE,
        doc_url=TEXT,
        client_id=ID,
        employee_id=ID,
    ),
    key=("account_id", "document_id", "line_id"),
    time_column="sold_at",
    sort_order=("sold_at", "doc_number", "line_id"),
)
UNSIGNED_SALES = replace(SALES, content=with_unsigned_ids(SALES.content))

KEY = list(SALES.key)
DOCUMENT = ["account_id", "document_id"]
ACCOUNT_DETAILS = ["account_name", "is_main", "status"]

SOURCE_LINES = struct(
    account_id=TEXT,
    document_id=ID,
    line_id=ID,
    sold_at=TIME,
    doc_number=TEXT,
    item_code=TEXT,
    item_title=TEXT,
    quantity=AMOUNT,
    unit_price=AMOUNT,
    unit_cost=AMOUNT,
    price_total=AMOUNT,
    cost_total=AMOUNT,
    doc_url=TEXT,
    client_id=ID,
    employee_id=ID,
    updated_at=TIME,
)
ACCOUNTS = struct(
    account_id=TEXT, account_name=TEXT, is_main=ByteType(), status=ByteType()
)
FEED = StructType([*struct(feed_id=ID, polled_at=TIME), *SOURCE_LINES])
TEXT_EXTRACT = struct(**dict.fromkeys([*SALES.content.names, "updated_at"], TEXT))
KEY_LIST = struct(account_id=TEXT, document_id=ID, line_id=ID)
KEY_FILE = struct(line_key=TEXT)
CONTROL = struct(
    sync_scope=TEXT, run_ts=TIME, force_full=BooleanType(), state_json=TEXT
)
