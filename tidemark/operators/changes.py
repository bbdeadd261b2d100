"""Change records: decode topic messages, type them into Bronze rows, and
turn capture envelopes and table snapshots into flat change records.

Every function here is a narrow transformation (no shuffle) except
:func:`decode_rejects`, which removes verbatim repeats by record position.
All of them work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import complete_records, field_text, is_json_object, parse_record, utf8_text
from tidemark.functions.typing import delete_flag, to_day, to_decimal, to_instant
from tidemark.spec import (
    CHANGE_METADATA, DELETED_COL, LOADED_COL, OFFSET_COL, OP_COL, PARTITION_COL, TS_COL, TableSpec,
)

# Columns of a raw message as a topic delivers it.
MESSAGE_VALUE = "kafka_value"
MESSAGE_PARTITION = "kafka_partition"
MESSAGE_OFFSET = "kafka_offset"
MESSAGE_TS = "kafka_ts"


def decode_changes(messages: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Parse each message value into the raw change-record fields of ``spec``.

    Keeps records whose value is a JSON object with an integer key in 64-bit
    range; tombstones, broken or wrapped JSON and string keys are dropped.
    Integer fields are ``bigint`` (null when not an integer), every other
    field is text: a string's content or a number's literal spelling.
    ``keep`` names message columns to carry along.

    The value is parsed once per record: generating a row from the parsed struct
    keeps the optimizer from repeating the parse in a filter below it.
    """
    carry = [F.col(c) for c in (keep or [])]
    text = messages.select(utf8_text(F.col(MESSAGE_VALUE)).alias("__text"), *carry)
    keyed = F.filter(complete_records(F.col("__text"), spec.raw_schema),
                     lambda found: found["record"][spec.key].isNotNull())
    parsed = text.select(F.explode(keyed).alias("__rec"), "__text", *carry)
    rec = F.col("__rec.record")
    cols: list[Column] = []
    for f in spec.payload:
        if f.kind == "id":
            cols.append(rec[f.name].alias(f.name))
        else:
            cols.append(field_text(F.col("__text"), rec[f.name], f.name).alias(f.name))
    for name, dtype in CHANGE_METADATA:
        if dtype == "bigint":
            cols.append(rec[name].alias(name))
        else:
            cols.append(field_text(F.col("__text"), rec[name], name).alias(name))
    return parsed.select(*cols, *[F.col(c) for c in (keep or [])])


def type_changes(raw: DataFrame, spec: TableSpec, loaded_at: Column) -> DataFrame:
    """Type raw change records into Bronze rows of ``spec``.

    Expects the raw fields of :func:`decode_changes` plus ``_kafka_partition``
    and ``_kafka_offset``.  ``loaded_at`` stamps the load time: the micro-batch
    time when streaming, or a scheduled clock when replaying a topic.
    """
    typed: dict[str, Column] = {}
    for f in spec.payload:
        src = F.col(f.name)
        if f.kind == "decimal":
            typed[f.name] = to_decimal(src, f.precision, f.scale)
        elif f.kind == "instant":
            typed[f.name] = to_instant(src)
        else:
            typed[f.name] = src.cast(f.raw_type)
    if spec.day_col:
        typed[spec.day_col] = to_day(typed[spec.day_of])
    if spec.with_delete_flag:
        typed[DELETED_COL] = delete_flag(F.col("__deleted"))
    typed[OP_COL] = F.col("__op")
    typed[TS_COL] = F.col("__ts_ms")
    typed[PARTITION_COL] = F.col(PARTITION_COL).cast("int")
    typed[OFFSET_COL] = F.col(OFFSET_COL).cast("bigint")
    typed[LOADED_COL] = loaded_at
    return raw.select(*[typed[c].alias(c) for c in spec.bronze_columns])


def messages_to_bronze(messages: DataFrame, spec: TableSpec, loaded_at: Column | None = None) -> DataFrame:
    """Decode and type topic messages into Bronze rows (one per kept record).

    ``loaded_at`` may refer to message columns such as ``kafka_ts``; it
    defaults to ``current_timestamp()``, one value per query or micro-batch.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    staged = messages.withColumn("__loaded", stamp)
    raw = decode_changes(staged, spec, keep=[MESSAGE_PARTITION, MESSAGE_OFFSET, "__loaded"])
    raw = (raw.withColumnRenamed(MESSAGE_PARTITION, PARTITION_COL)
              .withColumnRenamed(MESSAGE_OFFSET, OFFSET_COL))
    return type_changes(raw, spec, F.col("__loaded"))


def staging_view(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """The Bronze columns downstream models read: payload and change metadata,
    without the derived partition column.  A projection, never stored."""
    return bronze.select(*[c for c in spec.bronze_columns if c != spec.day_col])


def reject_reason(messages: DataFrame, spec: TableSpec) -> Column:
    """Why a message never reaches Bronze, or null when it does.

    ``tombstone`` (null value), ``not_json`` (not one complete JSON object),
    ``no_key`` (an object without an integer key in 64-bit range); checked in
    that order, so every record has at most one reason.
    """
    text = utf8_text(F.col(MESSAGE_VALUE))
    key = parse_record(text, f"`{spec.key}` bigint")[spec.key]
    return (F.when(F.col(MESSAGE_VALUE).isNull(), F.lit("tombstone"))
             .when(~is_json_object(text), F.lit("not_json"))
             .when(key.isNull(), F.lit("no_key")))


def decode_rejects(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per distinct record position that Bronze drops, with its reason."""
    flagged = messages.select(
        F.col(MESSAGE_PARTITION).cast("int").alias(MESSAGE_PARTITION),
        F.col(MESSAGE_OFFSET).cast("bigint").alias(MESSAGE_OFFSET),
        F.col(MESSAGE_TS).alias(MESSAGE_TS),
        reject_reason(messages, spec).alias("reason"),
    ).where(F.col("reason").isNotNull())
    # Verbatim repeats share a position and every other column, so a plain
    # distinct (a hash aggregate, partial before the shuffle) keeps one.
    return flagged.distinct()


# --- capture envelopes -------------------------------------------------------

ENVELOPE_SCHEMA = (
    "before string, after string, source struct<db: string, `table`: string>, "
    "op string, ts_ms bigint"
)


def unwrap_envelopes(raw: DataFrame) -> DataFrame:
    """Flatten capture envelopes ``{before, after, source, op, ts_ms}``.

    A delete keeps its ``before`` image, every other operation its ``after``
    image, as JSON text.  ``deleted`` is ``'true'`` for deletes, else
    ``'false'``.  Tombstones (null value) are kept with only their position;
    records that are not a JSON object with a top-level ``source`` object are
    dropped.
    """
    text = utf8_text(F.col(MESSAGE_VALUE))
    env = parse_record(text, ENVELOPE_SCHEMA)
    is_delete = env["op"] == F.lit("d")
    tomb = F.col(MESSAGE_VALUE).isNull()
    keep = tomb | env["source"].isNotNull()
    return raw.where(keep).select(
        F.col(MESSAGE_PARTITION).cast("int").alias(MESSAGE_PARTITION),
        F.col(MESSAGE_OFFSET).cast("bigint").alias(MESSAGE_OFFSET),
        env["source"]["db"].alias("db"),
        env["source"]["table"].alias("table_name"),
        env["op"].alias("op"),
        env["ts_ms"].alias("ts_ms"),
        F.when(tomb, F.lit(None).cast("string"))
         .when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias("deleted"),
        F.when(is_delete, env["before"]).otherwise(env["after"]).alias("image"),
    )


def route_changes(flat: DataFrame, include: list[str], prefix: str) -> DataFrame:
    """Keep changes of the listed ``db.table`` names and label each with its topic.

    Matching is exact and case-sensitive; tombstones carry no table and drop out.
    """
    qualified = F.concat_ws(".", F.col("db"), F.col("table_name"))
    return flat.where(F.col("db").isNotNull() & F.col("table_name").isNotNull()
                      & qualified.isin(include)).select(
        MESSAGE_PARTITION, MESSAGE_OFFSET,
        F.concat_ws(".", F.lit(prefix), F.col("db"), F.col("table_name")).alias("topic"),
        "op", "ts_ms", "deleted", "image",
    )


def routed_to_bronze(routed: DataFrame, spec: TableSpec, loaded_at: Column | None = None) -> DataFrame:
    """Type routed envelope changes of one table into Bronze rows of ``spec``.

    The image's fields become the payload and the envelope supplies the
    metadata (``__deleted``, ``__op``, ``__ts_ms``), so the same typing rules
    as for flat topic records apply.
    """
    payload_schema = ", ".join(f"`{f.name}` {f.raw_type}" for f in spec.payload)
    image = parse_record(F.col("image"), payload_schema)
    cols = []
    for f in spec.payload:
        if f.kind == "decimal":
            cols.append(field_text(F.col("image"), image[f.name], f.name).alias(f.name))
        else:
            cols.append(image[f.name].alias(f.name))
    raw = routed.select(
        *cols,
        F.col("deleted").alias("__deleted"), F.col("op").alias("__op"),
        F.col("ts_ms").alias("__ts_ms"),
        F.col(MESSAGE_PARTITION).alias(PARTITION_COL),
        F.col(MESSAGE_OFFSET).alias(OFFSET_COL),
    ).where(F.col(spec.key).isNotNull())
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return type_changes(raw, spec, stamp)


# --- snapshots -----------------------------------------------------------------

def _json_value(c: Column, dtype: str) -> Column:
    if dtype.startswith("decimal"):
        return c.cast("string")  # keeps the declared scale, e.g. 12.50
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c


def snapshot_to_changes(table: DataFrame, topic: str, db: str, table_name: str, key: str,
                        snapshot_ms: int, with_delete_flag: bool) -> DataFrame:
    """Emit every row of a source table as a snapshot-read (``r``) change record.

    ``value`` is flat JSON with every column (decimals as strings with their
    scale, timestamps as ISO-8601 UTC with ``Z``, nulls kept) plus the
    connector metadata.  Runs in the session time zone, which jobs pin to UTC.
    """
    fields = [_json_value(F.col(f.name), f.dataType.simpleString()).alias(f.name)
              for f in table.schema.fields]
    meta = []
    if with_delete_flag:
        meta.append(F.lit("false").alias("__deleted"))
    meta += [F.lit("r").alias("__op"), F.lit(snapshot_ms).cast("bigint").alias("__ts_ms"),
             F.lit(db).alias("__db"), F.lit(table_name).alias("__table")]
    value = F.to_json(F.struct(*fields, *meta), {"ignoreNullFields": "false"})
    return table.select(F.lit(topic).alias("topic"), F.col(key).cast("bigint").alias("entity_id"),
                        value.alias("value"))
