"""Job and user search, key lookups, role scoping, paging and the job worklist."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.exprs import JAVA_TRIM_CHARS, like_pattern
from fieldops.functions.joins import rows_for_keys
from fieldops.schemas import JOB_COLUMNS
from fieldops.session import to_instant, ts

DEFAULT_PAGE_SIZE = 20

NEXT_STATUS = {"SCHEDULED": "IN_PROGRESS", "IN_PROGRESS": "COMPLETED", "COMPLETED": "VALIDATED"}
# French labels of the lifecycle statuses and assignment modes in the job list.
STATUS_LABELS = {"SCHEDULED": "Planifiée", "IN_PROGRESS": "En cours", "COMPLETED": "Terminée", "VALIDATED": "Validée"}
MODE_LABELS = {"AUTO": "Auto", "MANUAL": "Manuelle"}


def _text_filter(columns: list[str], text: str | None):
    if text is None:
        return None
    text = text.strip(JAVA_TRIM_CHARS)
    if not text:
        return None
    pattern = F.lower(F.lit(like_pattern(text)))
    cond = None
    for c in columns:
        hit = F.coalesce(F.like(F.lower(F.col(c)), pattern), F.lit(False))
        cond = hit if cond is None else cond | hit
    return cond


def search_condition(text: str | None = None, status: str | None = None, assignment_mode: str | None = None,
                     technician_id: int | None = None, planned_from: datetime | str | None = None,
                     planned_to: datetime | str | None = None) -> Column:
    """Whether a job passes every given filter; text is a case-insensitive LIKE on reference or title."""
    conditions = [_text_filter(["reference", "title"], text)]
    if status is not None:
        conditions.append(F.col("status") == F.lit(status))
    if assignment_mode is not None:
        conditions.append(F.col("assignment_mode") == F.lit(assignment_mode))
    if technician_id is not None:
        conditions.append(F.col("technician_id") == F.lit(int(technician_id)))
    if planned_from is not None:
        conditions.append(F.col("planned_at") >= ts(to_instant(planned_from)))
    if planned_to is not None:
        conditions.append(F.col("planned_at") <= ts(to_instant(planned_to)))
    return reduce(lambda a, b: a & b, [c for c in conditions if c is not None], F.lit(True))


def search_interventions(jobs: DataFrame, **filters) -> DataFrame:
    """Jobs that pass every given filter of ``search_condition``."""
    return jobs.where(search_condition(**filters)).select(*JOB_COLUMNS)


def search_users(users: DataFrame, role: str | None = None, text: str | None = None) -> DataFrame:
    """Users by exact role and/or substring of email or name; public columns only."""
    out = users
    if role is not None:
        out = out.where(F.col("role") == F.lit(role))
    if text is not None and text.strip(JAVA_TRIM_CHARS):
        needle = F.lower(F.lit(text.strip(JAVA_TRIM_CHARS)))
        out = out.where(
            F.coalesce(F.contains(F.lower("email"), needle), F.lit(False))
            | F.coalesce(F.contains(F.lower("full_name"), needle), F.lit(False))
        )
    return out.select("id", "email", "full_name", "role", "created_at")


def lookup_by_key(job_keys: DataFrame, email_keys: DataFrame, jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve job ids and (case-insensitive) emails to stored ids, flagging misses.

    ``job_keys`` has a ``id`` column; ``email_keys`` an ``email`` column.
    """
    ids = job_keys.select("id").where(F.col("id").isNotNull()).distinct()
    hits = rows_for_keys(jobs.select("id"), ids, ["id"]).withColumn("_hit", F.lit(True))
    found_jobs = ids.join(hits, "id", "left").select(
        F.lit("job_id").alias("kind"), F.col("id").cast("string").alias("key"),
        F.coalesce("_hit", F.lit(False)).alias("found"), F.when(F.col("_hit"), F.col("id")).alias("id"),
    )
    emails = email_keys.select(F.lower("email").alias("key")).where(F.col("key").isNotNull()).distinct()
    owners = users.groupBy(F.lower("email").alias("key")).agg(F.min("id").alias("id"))
    found_users = emails.join(owners, "key", "left").select(
        F.lit("email").alias("kind"), "key", F.col("id").isNotNull().alias("found"), "id",
    )
    return found_jobs.unionByName(found_users)


def scope_by_role(callers: DataFrame, users: DataFrame) -> DataFrame:
    """For each caller email: its role and the technician id it is restricted to, if any."""
    owners = users.groupBy(F.lower("email").alias("_key")).agg(
        F.min_by(F.struct("id", "role"), F.col("id")).alias("_u"))
    resolved = callers.select("actor_email").distinct() \
        .join(owners, F.lower(F.col("actor_email")) == F.col("_key"), "left")
    scope = F.when(F.col("_u.role") == "TECH", F.col("_u.id"))
    return resolved.select(
        "actor_email", F.col("_u.role").alias("role"), scope.alias("scope_technician_id"),
        scope.isNull().alias("sees_all"),
    )


def page_of(rows: DataFrame, order: list, page: int = 0, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of ``rows`` in ``order`` (a total order) with positions and totals.

    The page is a top-k with offset, so each task keeps only ``(page + 1) * size`` rows.
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    if page < 0:
        raise ValueError("page must be zero or more")
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    top = rows.orderBy(*order).offset(page * size).limit(size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(page * size)).cast("long").alias("position"),
        *rows.columns,
        total.alias("total_rows"),
        F.ceil(total / F.lit(size)).cast("long").alias("total_pages"),
    )


def paginate(jobs: DataFrame, page: int = 0, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the job list in planned order, then id."""
    return page_of(jobs.select("id", "reference", "status", "planned_at"),
                   [F.col("planned_at").asc(), F.col("id").asc()], page, size)


def paginate_users(users: DataFrame, page: int = 0, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the user list (public columns) in id order."""
    return page_of(users.select("id", "email", "full_name", "role", "created_at"), [F.col("id").asc()], page, size)


def interventions_with_technician(jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Jobs with their technician nested as {id, full_name, email}; null when unassigned."""
    techs = users.select(F.col("id").alias("_tid"), F.struct("id", "full_name", "email").alias("technician"))
    return jobs.join(techs, jobs["technician_id"] == techs["_tid"], "left").select(*JOB_COLUMNS, "technician")


def worklist(jobs: DataFrame, role: str = "TECH") -> DataFrame:
    """Next lifecycle status, whether ``role`` may advance to it, and French labels."""
    nxt = F.try_element_at(F.create_map(*[F.lit(x) for kv in NEXT_STATUS.items() for x in kv]), F.col("status"))
    if role in ("ADMIN", "DISPATCHER"):
        can = nxt.isNotNull()
    elif role == "TECH":
        can = F.coalesce(nxt.isin("IN_PROGRESS", "COMPLETED"), F.lit(False))
    else:
        can = F.lit(False)
    label = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv]), F.col("status")),
        F.lit(STATUS_LABELS["VALIDATED"]),
    )
    mode = F.when(F.col("assignment_mode") == "AUTO", MODE_LABELS["AUTO"]).otherwise(MODE_LABELS["MANUAL"])
    return jobs.select("id", nxt.alias("next_status"), can.alias("can_advance"), label.alias("status_label"),
                       mode.alias("mode_label"))


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

SEARCH_INTERVENTIONS_SQL = """
SELECT id, reference, title, description, status, assignment_mode, planned_at, started_at, completed_at,
       validated_at, technician_id, latitude, longitude, created_at, updated_at
FROM interventions
"""

SEARCH_USERS_SQL = "SELECT id, email, full_name, role, created_at FROM users"

LOOKUP_BY_KEY_SQL = """
WITH ids AS (SELECT DISTINCT id FROM status_commands WHERE id IS NOT NULL),
emails AS (SELECT DISTINCT lower(actor_email) AS k FROM status_commands WHERE actor_email IS NOT NULL),
owners AS (SELECT lower(email) AS k, min(id) AS id FROM users GROUP BY 1)
SELECT 'job_id' AS kind, CAST(ids.id AS VARCHAR) AS key, j.id IS NOT NULL AS found, j.id AS id
FROM ids LEFT JOIN interventions j ON j.id = ids.id
UNION ALL
SELECT 'email', emails.k, owners.id IS NOT NULL, owners.id FROM emails LEFT JOIN owners USING (k)
"""

SCOPE_BY_ROLE_SQL = """
WITH callers AS (SELECT actor_email FROM job_commands UNION SELECT actor_email FROM status_commands),
owners AS (SELECT lower(email) AS k, arg_min(role, id) AS role, min(id) AS id FROM users GROUP BY 1)
SELECT c.actor_email, o.role, CASE WHEN o.role = 'TECH' THEN o.id END AS scope_technician_id,
       (CASE WHEN o.role = 'TECH' THEN o.id END) IS NULL AS sees_all
FROM callers c LEFT JOIN owners o ON o.k = lower(c.actor_email)
"""

PAGINATE_SQL = """
WITH o AS (SELECT id, reference, status, planned_at, row_number() OVER (ORDER BY planned_at, id) AS position
           FROM interventions)
SELECT position, id, reference, status, planned_at, (SELECT count(*) FROM interventions) AS total_rows,
       CAST(ceil((SELECT count(*) FROM interventions) / 20.0) AS BIGINT) AS total_pages
FROM o WHERE position BETWEEN 1 AND 20
"""

INTERVENTIONS_WITH_TECHNICIAN_SQL = """
SELECT j.*, CASE WHEN u.id IS NOT NULL THEN {'id': u.id, 'full_name': u.full_name, 'email': u.email} END AS technician
FROM interventions j LEFT JOIN users u ON u.id = j.technician_id
"""

WORKLIST_SQL = """
SELECT id,
       CASE status WHEN 'SCHEDULED' THEN 'IN_PROGRESS' WHEN 'IN_PROGRESS' THEN 'COMPLETED'
                   WHEN 'COMPLETED' THEN 'VALIDATED' END AS next_status,
       status IN ('SCHEDULED', 'IN_PROGRESS') AS can_advance,
       CASE status WHEN 'SCHEDULED' THEN 'Planifiée' WHEN 'IN_PROGRESS' THEN 'En cours'
                   WHEN 'COMPLETED' THEN 'Terminée' ELSE 'Validée' END AS status_label,
       CASE WHEN assignment_mode = 'AUTO' THEN 'Auto' ELSE 'Manuelle' END AS mode_label
FROM interventions
"""

PAGINATE_USERS_SQL = """
WITH o AS (SELECT id, email, full_name, role, created_at, row_number() OVER (ORDER BY id) AS position FROM users)
SELECT position, id, email, full_name, role, created_at, (SELECT count(*) FROM users) AS total_rows,
       CAST(ceil((SELECT count(*) FROM users) / 20.0) AS BIGINT) AS total_pages
FROM o WHERE position BETWEEN 1 AND 20
"""
