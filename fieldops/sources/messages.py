"""Decoding raw broker change records into typed change events.

Two record shapes arrive: flat rows (the job fields plus ``op``/``__op`` and
``source_ts_ms``/``__source_ts_ms``) and envelopes ``{before, after, op, source{ts_ms}}``.
Each value is parsed once into a VARIANT, which keeps the JSON type of every field, so a
field of the wrong type (a number where text is expected, text where a number is expected,
a fraction where an integer is expected) becomes null instead of being coerced. Times come
as ISO-8601 text or as epoch milliseconds. Records that are not JSON objects, or whose id is
missing or not an integer, go to quarantine with a reason. The same functions serve a batch
table and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_TOPIC = "ops.raw.interventions"

# Job fields of a change record and how each is typed.
TEXT_FIELDS = ["reference", "title", "description", "status", "assignment_mode"]
INTEGER_FIELDS = ["id", "technician_id"]
NUMBER_FIELDS = ["latitude", "longitude"]
TIME_FIELDS = ["planned_at", "started_at", "completed_at", "validated_at", "created_at", "updated_at"]
JOB_FIELD_ORDER = ["id", "reference", "title", "description", "status", "assignment_mode", "planned_at",
                   "started_at", "completed_at", "validated_at", "technician_id", "latitude", "longitude",
                   "created_at", "updated_at"]

_INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def text_of(v: Column) -> Column:
    return F.when(_json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def integer_of(v: Column) -> Column:
    return F.when(_json_type(v).rlike(_INTEGRAL), F.try_variant_get(v, "$", "bigint"))


def number_of(v: Column) -> Column:
    return F.when(_json_type(v).rlike(_NUMERIC), F.try_variant_get(v, "$", "double"))


def parse_instant(text: Column) -> Column:
    """An instant from a full ISO-8601 date and time; any other text, a time alone too, is null."""
    t = F.trim(text)
    full = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    return F.when(full, t.try_cast("timestamp"))


def instant_of(v: Column) -> Column:
    """A time given as ISO-8601 text or as epoch milliseconds (a JSON integer)."""
    return F.coalesce(F.when(_json_type(v).rlike(_INTEGRAL), F.timestamp_millis(F.try_variant_get(v, "$", "bigint"))),
                      parse_instant(text_of(v)))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(decoded change events, quarantined records) from raw broker records.

    Tombstones (null values) are dropped. Each readable record gives one row keyed by
    (topic, partition, offset); duplicated content at other offsets stays separate. Of a field that an
    object names twice, the last value counts. Decoded events also carry the record columns ``keep``.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    live = messages.where(F.col("msg_value").isNotNull())
    v = F.try_parse_json("msg_value")
    envelope = F.col("topic") == ENVELOPE_TOPIC
    parsed = live.select("topic", "partition", "offset", *keep, v.alias("_v"))
    op_env = text_of(_field(F.col("_v"), "op"))
    row = F.when(envelope, F.when(op_env == "d", _field(F.col("_v"), "before"))
                 .otherwise(_field(F.col("_v"), "after"))).otherwise(F.col("_v"))
    op = F.when(envelope, op_env).otherwise(
        F.coalesce(text_of(_field(F.col("_v"), "op")), text_of(_field(F.col("_v"), "__op"))))
    source = F.when(envelope, _field(_field(F.col("_v"), "source"), "ts_ms")).otherwise(
        F.coalesce(_field(F.col("_v"), "source_ts_ms"), _field(F.col("_v"), "__source_ts_ms")))
    shaped = parsed.select(
        "topic", "partition", "offset", *keep,
        _json_type(F.col("_v")).startswith("OBJECT").alias("_is_object"),
        row.alias("_row"), op.alias("op"), source.alias("_src"),
    )

    def typed(name: str) -> Column:
        x = _field(F.col("_row"), name)
        if name in TEXT_FIELDS:
            return text_of(x)
        if name in INTEGER_FIELDS:
            return integer_of(x)
        if name in NUMBER_FIELDS:
            return number_of(x)
        return instant_of(x)

    with_id = shaped.withColumn("id", typed("id"))
    reason = F.when(~F.coalesce(F.col("_is_object"), F.lit(False)), "not_a_json_object").when(F.col("id").isNull(), "missing_or_bad_id")
    judged = with_id.withColumn("reason", reason)
    decoded = judged.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", *keep,
        *[F.col("id") if c == "id" else typed(c).alias(c) for c in JOB_FIELD_ORDER],
        F.col("op"), instant_of(F.col("_src")).alias("source_ts_ms"),
    )
    quarantine = judged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    return decoded, quarantine


def kafka_messages(spark, bootstrap_servers: str, topics: list[str], max_offsets_per_trigger: int | None = None):
    """Broker records as a stream from the earliest offset, in the raw-record layout.

    Needs the Spark Kafka connector on the classpath. The columns match the
    ``change_messages`` table, so ``decode_messages`` applies unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )
