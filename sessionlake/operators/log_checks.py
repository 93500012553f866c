"""Checks of the change log itself: what its row images carry, and which versions it lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.envelope import decode_row_versions, with_decoded, with_identity
from sessionlake.functions.values import utc_date
from sessionlake.operators.changes import DECODED_SQL, IDENTITY
from sessionlake.schemas import SESSION_COLUMNS, TEXT_COLUMNS
from sessionlake.sources.tables import read_table, stored


def _json_type(value: Column) -> Column:
    """The JSON type of a variant.  A number too long for 64 bits is an integer if it has no fraction."""
    name = F.schema_of_variant(value)
    whole = (name == "BIGINT") | name.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    return (F.when(name == "STRING", "string").when(whole, "integer").when(name == "BOOLEAN", "boolean")
            .when(name == "VOID", "null").when(name.startswith("OBJECT"), "object")
            .when(name.startswith("ARRAY"), "array").otherwise("number"))


def field_types(messages: DataFrame) -> DataFrame:
    """Per UTC day, the fields of the row images, their JSON types and how many messages have them.

    Session fields that an image lacks count as ``missing``, as do all of an
    image that repeats a field name.  Whatever the number of fields, images
    are reduced to counts by the tasks that read them.
    """
    images = with_decoded(messages).where("has_after").select(
        utc_date(F.col("timestamp")).alias("day"),
        F.try_variant_get(F.try_parse_json("_text"), "$.payload.after", "variant").alias("image"))
    fields = images.lateralJoin(images.sparkSession.tvf.variant_explode(F.col("image").outer()))
    found = stored(fields.groupBy("day", F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type"))
                   .agg(F.count(F.lit(1)).alias("messages")), "field-types")
    known = F.col("field").isin(SESSION_COLUMNS)
    totals = images.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    expected = totals.withColumn("field", F.explode(F.array(*map(F.lit, SESSION_COLUMNS))))
    held = found.where(known).groupBy("day", "field").agg(F.sum("messages").alias("held"))
    missing = (expected.join(held, ["day", "field"], "left")
               .withColumn("messages", F.col("total") - F.coalesce("held", F.lit(0))).where("messages > 0")
               .select("day", "field", F.lit("missing").alias("json_type"), "messages"))
    return found.unionByName(missing).select("day", "field", "json_type", known.alias("known"), "messages")


def _comparable(image: str) -> Column:
    """The fields that make a version, as one value; numbers are equal whatever their spelling."""
    amount = F.col(f"{image}.purchase_amount")
    number = amount.try_cast("decimal(38,10)").cast("string")
    return F.struct(*(F.col(f"{image}.{c}").alias(c) for c in TEXT_COLUMNS[1:-1]),
                    F.coalesce(number, amount).alias("purchase_amount"))


def lost_versions(messages: DataFrame) -> DataFrame:
    """Updates and deletes whose old row no earlier message carried.

    ``reason`` is ``expired`` where the session has no earlier message at all,
    else ``lost``.  Old rows are matched to the first message that brought an
    equal one, by joins on the session and the row.
    """
    decoded = with_identity(with_decoded(messages)).withColumn("_row", decode_row_versions(F.col("_text")))
    readable = F.col("valid_json") & F.col("has_payload")
    rows = stored(decoded.select(
        *IDENTITY, "partition", "offset", "timestamp", "op", F.sha2("value", 256).alias("digest"),
        F.when(F.col("has_after"), _comparable("_row.payload.after")).alias("new_row"),
        F.when(readable & F.col("op").isin("u", "d") & F.col("_row.payload.before").isNotNull(),
               _comparable("_row.payload.before")).alias("old_row")), "row-versions")
    first = rows.groupBy(*IDENTITY).agg(F.min("offset").alias("first_offset"))
    brought = rows.where("new_row is not null").groupBy(*IDENTITY, F.to_json("new_row").alias("row")).agg(
        F.min("offset").alias("brought_at"))
    # A message that was sent again counts once, at its first offset.
    examined = rows.where("old_row is not null").groupBy(*IDENTITY, "digest").agg(
        F.min(F.struct("offset", "partition", "timestamp", "op", F.to_json("old_row").alias("row"))).alias("m")).select(
        *IDENTITY, "m.*")
    return (examined.join(first, IDENTITY).join(brought, [*IDENTITY, "row"], "left")
            .where("brought_at is null or brought_at >= offset")
            .select("partition", "offset", "timestamp", F.col("key_user_id").alias("user_id"),
                    F.col("key_session_id").alias("session_id"), "op",
                    F.when(F.col("first_offset") < F.col("offset"), "lost").otherwise("expired").alias("reason")))


def message_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types of the row images per day."""
    return field_types(read_table(spark, data_dir, "change_messages"))


def change_log_lost_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session versions that the log never delivered readably."""
    return lost_versions(read_table(spark, data_dir, "change_messages"))


_FIELDS = ", ".join(f"'{c}'" for c in SESSION_COLUMNS)
MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH m AS (SELECT CAST("timestamp" AS DATE) AS day, json_extract(jt, '$.payload.after') AS image
           FROM ({DECODED_SQL}) WHERE has_after),
k AS (SELECT day, image, unnest(json_keys(image)) AS field FROM m),
t AS (SELECT day, field, json_type(json_extract(image, '$."' || field || '"')) AS t FROM k),
f AS (SELECT day, field,
             CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                    WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type, count(*) AS messages
      FROM t GROUP BY ALL),
x AS (SELECT day, field, total - coalesce((SELECT sum(messages) FROM f WHERE f.day = a.day AND f.field = a.field), 0) AS n
      FROM (SELECT day, count(*) AS total, unnest([{_FIELDS}]) AS field FROM m GROUP BY day) a)
SELECT day, field, json_type, field IN ({_FIELDS}) AS known, messages FROM f
UNION ALL SELECT day, field, 'missing', true, CAST(n AS BIGINT) FROM x WHERE n > 0
"""


def _row_sql(image: str) -> str:
    amount = f"json_extract_string(jt, '$.payload.{image}.purchase_amount')"
    texts = ", ".join(f"json_extract_string(jt, '$.payload.{image}.{c}')" for c in TEXT_COLUMNS[1:-1])
    return f"[{texts}, coalesce(CAST(TRY_CAST({amount} AS DECIMAL(38,10)) AS VARCHAR), {amount})]"


CHANGE_LOG_LOST_VERSIONS_SQL = f"""
WITH d AS (SELECT *, min("offset") OVER (PARTITION BY key, value) AS first_copy,
                  min("offset") OVER (PARTITION BY key_user_id, key_session_id) AS first_offset,
                  CASE WHEN has_after THEN {_row_sql('after')} END AS new_row,
                  CASE WHEN has_payload AND op IN ('u', 'd') AND json_type(jt, '$.payload.before') = 'OBJECT'
                       THEN {_row_sql('before')} END AS old_row
           FROM ({DECODED_SQL}))
SELECT "partition", "offset", "timestamp", key_user_id AS user_id, key_session_id AS session_id, op,
       CASE WHEN first_offset < "offset" THEN 'lost' ELSE 'expired' END AS reason
FROM d WHERE old_row IS NOT NULL AND "offset" = first_copy AND NOT EXISTS (
  SELECT 1 FROM d e WHERE e.key_user_id = d.key_user_id AND e.key_session_id = d.key_session_id
                      AND e."offset" < d."offset" AND e.new_row = d.old_row)
"""
