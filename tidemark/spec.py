"""Table specifications: one description drives all three layers of a table.

A :class:`TableSpec` names the change topic, the primary key, the payload
fields with their wire and stored types, and how the Bronze log is laid out.
Decoding, typing, ranking and the Silver projection all read it, so a new
payload column is added in one place and reaches every layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Field kinds: how a payload field travels in the JSON record and how it is stored.
#   "id"       JSON integer            -> bigint (null when not an integer in 64-bit range)
#   "decimal"  JSON string or number   -> decimal(p, s), rounded half up, null when invalid
#   "instant"  ISO-8601 text           -> timestamp (UTC instant), null when not a time
#   "text"     JSON string             -> string, exactly as sent


@dataclass(frozen=True)
class PayloadField:
    name: str
    kind: str
    precision: int = 0
    scale: int = 0

    @property
    def raw_type(self) -> str:
        return "bigint" if self.kind == "id" else "string"

    @property
    def stored_type(self) -> str:
        if self.kind == "id":
            return "bigint"
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        if self.kind == "instant":
            return "timestamp"
        return "string"


# Change-record metadata added by the capture connector, with their wire types.
CHANGE_METADATA = (
    ("__deleted", "string"),
    ("__op", "string"),
    ("__ts_ms", "bigint"),
    ("__db", "string"),
    ("__table", "string"),
)

# Columns every Bronze table carries after its payload.
OP_COL = "_cdc_op"
TS_COL = "_cdc_ts_ms"
DELETED_COL = "_cdc_deleted"
PARTITION_COL = "_kafka_partition"
OFFSET_COL = "_kafka_offset"
LOADED_COL = "_ingested_at"


@dataclass(frozen=True)
class TableSpec:
    name: str
    topic: str
    key: str
    fields: tuple[PayloadField, ...]
    with_delete_flag: bool = False
    day_of: str | None = None  # instant field whose UTC date partitions Bronze
    day_col: str | None = None
    silver_name: str = ""
    extra: tuple[PayloadField, ...] = field(default_factory=tuple)

    @property
    def payload(self) -> tuple[PayloadField, ...]:
        return self.fields + self.extra

    @property
    def payload_names(self) -> list[str]:
        return [f.name for f in self.payload]

    @property
    def partition_by(self) -> list[str]:
        return [self.day_col] if self.day_col else []

    def widened(self, *more: PayloadField) -> "TableSpec":
        """The same table with payload columns added by schema evolution."""
        return replace(self, extra=self.extra + tuple(more))

    @property
    def raw_schema(self) -> str:
        """DDL of the flat change record as parsed from JSON."""
        cols = [f"`{f.name}` {f.raw_type}" for f in self.payload]
        cols += [f"`{n}` {t}" for n, t in CHANGE_METADATA]
        return ", ".join(cols)

    @property
    def bronze_columns(self) -> list[str]:
        cols = [f.name for f in self.fields]
        if self.day_col:
            cols.append(self.day_col)
        if self.with_delete_flag:
            cols.append(DELETED_COL)
        cols += [OP_COL, TS_COL, PARTITION_COL, OFFSET_COL, LOADED_COL]
        return cols + [f.name for f in self.extra]

    @property
    def bronze_ddl(self) -> str:
        types = {f.name: f.stored_type for f in self.payload}
        types.update({
            self.day_col or "": "date", DELETED_COL: "boolean", OP_COL: "string",
            TS_COL: "bigint", PARTITION_COL: "int", OFFSET_COL: "bigint",
            LOADED_COL: "timestamp",
        })
        return ", ".join(f"`{c}` {types[c]}" for c in self.bronze_columns)

    @property
    def silver_ddl(self) -> str:
        types = {f.name: f.stored_type for f in self.payload}
        types.update({"last_operation": "string", TS_COL: "bigint", LOADED_COL: "timestamp"})
        return ", ".join(f"`{c}` {types[c]}" for c in self.silver_columns)

    @property
    def silver_columns(self) -> list[str]:
        return ([f.name for f in self.fields] + ["last_operation", TS_COL, LOADED_COL]
                + [f.name for f in self.extra])


ORDERS = TableSpec(
    name="orders",
    topic="cdc.source_db.orders",
    key="order_id",
    fields=(
        PayloadField("order_id", "id"),
        PayloadField("customer_id", "id"),
        PayloadField("amount", "decimal", 10, 2),
        PayloadField("order_date", "instant"),
    ),
    with_delete_flag=True,
    day_of="order_date",
    day_col="order_date_day",
    silver_name="orders_silver",
)

CUSTOMERS = TableSpec(
    name="customers",
    topic="cdc.source_db.customers",
    key="customer_id",
    fields=(
        PayloadField("customer_id", "id"),
        PayloadField("customer_name", "text"),
        PayloadField("join_date", "instant"),
    ),
    silver_name="customers_silver",
)

PAYMENTS = TableSpec(
    name="payments",
    topic="cdc.source_db.payments",
    key="payment_id",
    fields=(
        PayloadField("payment_id", "id"),
        PayloadField("order_id", "id"),
        PayloadField("method", "text"),
        PayloadField("amount", "decimal", 10, 2),
        PayloadField("paid_at", "instant"),
    ),
    silver_name="payments_silver",
)

# The discount column the source orders table gained during the capture window.
DISCOUNT = PayloadField("discount", "decimal", 5, 2)

ORDERS_WITH_DISCOUNT = ORDERS.widened(DISCOUNT)
