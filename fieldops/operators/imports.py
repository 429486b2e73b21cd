"""Bulk loads keyed by a case-insensitive natural key, and retention of the newest jobs.

Imports are full outer merges on the lowered key. An import key that repeats inside the file
is ambiguous, so all its rows are rejected. New rows get ids above the current maximum,
numbered by a distributed global rank.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.joins import rows_for_keys
from fieldops.functions.ranking import global_rank
from fieldops.operators.quality import stored_coordinate
from fieldops.schemas import JOB_COLUMNS
from fieldops.session import to_instant, ts


def _split_repeated(rows: DataFrame, key: str, reason: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rejected rows of repeated keys with a reason)."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    tagged = rows.join(counts, key)
    return (tagged.where(F.col("_n") == 1).drop("_n"),
            tagged.where(F.col("_n") > 1).drop("_n").withColumn("reason", F.lit(reason)))


def resolve_technician_email(rows: DataFrame, users: DataFrame, email_col: str = "technician_email",
                             out_col: str = "_tech_id") -> DataFrame:
    """Add the id of the user whose email equals ``email_col`` exactly (case-sensitive), else null."""
    emails = users.groupBy(F.col("email").alias("_email")).agg(F.min("id").alias(out_col))
    return rows.join(emails, rows[email_col] == emails["_email"], "left").drop("_email")


def restrict_to_references(jobs: DataFrame, references: DataFrame) -> DataFrame:
    """Jobs whose reference equals one of the listed references exactly, case included."""
    refs = references.select("reference").where(F.col("reference").isNotNull()).distinct()
    return jobs.join(refs, "reference", "left_semi").select(*jobs.columns)


def import_interventions(jobs: DataFrame, imports: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert imported jobs by lower(reference); returns (new jobs table, rejected rows).

    A matched job keeps its id, reference and created_at and takes every other column from the
    import row, nulls included. The technician is the user whose email equals the given one
    exactly; unknown or null emails leave the job unassigned. Only jobs whose key appears in
    the import are joined to it; all other jobs pass through an anti-join on the (small) set
    of import keys, so the jobs table is never shuffled as a whole.
    """
    rows = resolve_technician_email(imports.withColumn("_key", F.lower("reference")), users)
    unique, rejected = _split_repeated(rows, "_key", "repeated reference")
    incoming = unique.select(
        "_key", F.col("reference").alias("_ref"), F.col("created_at").alias("_created"),
        "title", "description", "status", "assignment_mode", "planned_at", "started_at", "completed_at",
        "validated_at", F.col("_tech_id").alias("technician_id"),
        stored_coordinate("latitude").alias("latitude"), stored_coordinate("longitude").alias("longitude"),
        "updated_at",
    )
    keyed = jobs.withColumn("_key", F.lower("reference"))
    matched = rows_for_keys(keyed, incoming, ["_key"]).select("_key", "id", "reference", "created_at")
    updated = matched.join(incoming.drop("_ref", "_created"), "_key").select(*JOB_COLUMNS)
    unchanged = keyed.join(incoming.select("_key"), "_key", "left_anti").select(*JOB_COLUMNS)
    fresh_rows = incoming.join(matched.select("_key"), "_key", "left_anti")
    max_id = jobs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    ids = global_rank(fresh_rows.select("_key"), ["_key"], "_k").select(
        "_key", (max_id + F.col("_k")).cast("long").alias("id"))
    created = fresh_rows.join(ids, "_key").select(
        *[F.col("_ref").alias(c) if c == "reference" else F.col("_created").alias(c) if c == "created_at"
          else F.col(c) for c in JOB_COLUMNS])
    rejected_rows = rejected.select("reference", "technician_email", "reason")
    return unchanged.unionByName(updated).unionByName(created), rejected_rows


def import_users(users: DataFrame, imports: DataFrame, policy: str = "update",
                 as_of: datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load users by lower(email): update name and role of matches, or leave them ('ignore')."""
    if policy not in ("update", "ignore"):
        raise ValueError(f"unknown import policy {policy!r}")
    as_of = to_instant(as_of)
    rows = imports.withColumn("_key", F.lower("email"))
    unique, rejected = _split_repeated(rows, "_key", "repeated email")
    inc = unique.select("_key", F.col("email").alias("_email"), F.col("full_name").alias("_name"),
                        F.col("role").alias("_role"), F.lit(True).alias("_in"))
    current = users.withColumn("_key", F.lower("email"))
    merged = current.join(inc, "_key", "full_outer")
    max_id = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    fresh = global_rank(merged.where(F.col("id").isNull()).select("_key"), ["_key"], "_k") \
        .select("_key", (max_id + F.col("_k")).cast("long").alias("_new_id"))
    merged = merged.join(fresh, "_key", "left")
    is_new = F.col("id").isNull()
    take = F.col("_in").isNotNull() & (F.lit(policy == "update") | is_new)
    out = merged.select(
        F.coalesce(F.col("id"), F.col("_new_id")).alias("id"),
        F.coalesce(F.col("email"), F.col("_email")).alias("email"),
        F.when(take, F.col("_name")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(take, F.col("_role")).otherwise(F.col("role")).alias("role"),
        F.when(is_new, ts(as_of)).otherwise(F.col("created_at")).alias("created_at"),
    )
    return out, rejected.select("email", "reason")


def retain_newest(jobs: DataFrame, n: int = 100) -> tuple[DataFrame, DataFrame]:
    """Keep the newest ``max(n, 1)`` jobs by created_at (then id); returns (kept, deleted ids).

    A top-n over the two ordering columns finds the oldest job to keep; both results are then
    plain filters on the jobs table.
    """
    age = F.struct("created_at", "id")
    oldest = jobs.select(age.alias("_age")).orderBy(F.desc("_age")).limit(max(int(n), 1)).agg(F.min("_age")).scalar()
    stays = F.coalesce(age >= oldest, F.lit(False))
    return jobs.where(stays).select(*JOB_COLUMNS), jobs.where(~stays).select("id")


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

RETAIN_NEWEST_SQL = """
SELECT id, reference, title, description, status, assignment_mode, planned_at, started_at, completed_at,
       validated_at, technician_id, latitude, longitude, created_at, updated_at
FROM interventions ORDER BY created_at DESC, id DESC LIMIT 100
"""

RESTRICT_TO_REFERENCES_SQL = """
SELECT * FROM interventions WHERE reference IN (SELECT reference FROM job_imports WHERE reference IS NOT NULL)
"""

RESOLVE_TECHNICIAN_EMAIL_SQL = """
SELECT i.reference, i.technician_email, (SELECT min(u.id) FROM users u WHERE u.email = i.technician_email)
       AS technician_id
FROM job_imports i
"""
