"""Many job-list requests in one pass: each filtered, limited to its caller, sorted as asked and paged."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.joins import rows_for_keys
from fieldops.functions.ranking import global_rank
from fieldops.operators.search import DEFAULT_PAGE_SIZE, interventions_with_technician, search_condition

# Pages that end within so many rows are cut from each task's first rows; deeper ones are found by global rank.
SHALLOW_ROWS = 10_000
_HEX, _REVERSED = "0123456789ABCDEF", "FEDCBA9876543210"


@dataclass(frozen=True)
class JobListRequest:
    """A caller's view of the job list; filters that are None do not apply, pages count from 0."""

    caller: str
    text: str | None = None
    status: str | None = None
    assignment_mode: str | None = None
    technician_id: int | None = None
    planned_from: datetime | str | None = None
    planned_to: datetime | str | None = None
    sort: str = "planned_at"
    descending: bool = False
    page: int = 0
    size: int = DEFAULT_PAGE_SIZE

    def filters(self) -> dict:
        return {k: getattr(self, k) for k in ("text", "status", "assignment_mode", "technician_id", "planned_from", "planned_to")}


def sort_key(jobs: DataFrame, column: str, descending: bool) -> Column:
    """Text whose plain order is that of the column, null as the greatest value, so that requests can share a column.

    Numbers and times become 16 hexadecimal digits with the sign turned, text the digits of its bytes, which keeps
    the order of code points. For a descending order each digit is mirrored, and an end mark puts a text after its
    continuations.
    """
    kind, value = dict(jobs.dtypes)[column], F.col(column)
    if kind == "string":
        digits = F.hex(F.encode(value, "UTF-8"))
    else:
        number = F.unix_micros(value) if kind == "timestamp" else (value * 1_000_000 if kind.startswith("decimal") else value).cast("long")
        digits = F.lpad(F.hex(number.bitwiseXOR(F.lit(-2**63))), 16, "0")
    if descending:
        return F.coalesce(F.concat(F.translate(digits, _HEX, _REVERSED), F.lit("~")), F.lit(""))
    return F.coalesce(digits, F.lit("~"))


def _visible_to(jobs: DataFrame, users: DataFrame, requests: list[JobListRequest]) -> list[Column]:
    """What each caller may see: technicians their own jobs, unknown callers none. One small lookup for all requests."""
    emails = sorted({r.caller.lower() for r in requests})
    known = {u.email: u for u in users.where(F.lower("email").isin(emails)).groupBy(F.lower("email").alias("email")).agg(
        F.min_by("role", "id").alias("role"), F.min("id").alias("id")).collect()}
    found = [known.get(r.caller.lower()) for r in requests]
    return [F.lit(False) if u is None else F.col("technician_id") == u.id if u.role == "TECH" else F.lit(True) for u in found]


def job_list(jobs: DataFrame, users: DataFrame, requests: list[JobListRequest]) -> DataFrame:
    """One row per request and job on its page, with the position and the totals over all its jobs.

    Ties in the sort column go to the lower id. A request without matching jobs has no rows.
    """
    for r in requests:
        if r.size < 1 or r.page < 0 or r.sort not in jobs.columns:
            raise ValueError(f"no such page or sort column: {r}")
    hits = [F.when(search_condition(**r.filters()) & seen, F.struct(F.lit(k).alias("request"), sort_key(jobs, r.sort, r.descending).alias("key")))
            for k, (r, seen) in enumerate(zip(requests, _visible_to(jobs, users, requests)), 1)]
    matched = jobs.select("id", F.explode(F.array_compact(F.array(*hits))).alias("hit")).select("id", "hit.*")
    totals = matched.groupBy("request").agg(F.count("*").alias("total_rows"))
    pages = totals.sparkSession.createDataFrame(
        [(k, r.page * r.size, (r.page + 1) * r.size, r.size) for k, r in enumerate(requests, 1)], "request int, after long, last long, size int")

    shallow = [k for k, r in enumerate(requests, 1) if (r.page + 1) * r.size <= SHALLOW_ROWS]
    furthest = max(((requests[k - 1].page + 1) * requests[k - 1].size for k in shallow), default=0)
    in_order = Window.partitionBy("request").orderBy("key", "id")
    placed = matched.where(F.col("request").isin(shallow)).withColumn("position", F.row_number().over(in_order).cast("long")).where(
        F.col("position") <= furthest)
    if len(shallow) < len(requests):
        ranked = global_rank(matched.where(~F.col("request").isin(shallow)), ["request", "key", "id"], "position")
        before = ranked.groupBy("request").agg((F.min("position") - 1).alias("before"))
        placed = placed.unionByName(ranked.join(F.broadcast(before), "request").withColumn("position", F.col("position") - F.col("before")).drop("before"))
    rows = placed.join(F.broadcast(pages), "request").where("position > after and position <= last").join(totals, "request").select(
        "request", "position", "id", "total_rows", F.ceil(F.col("total_rows") / F.col("size")).cast("long").alias("total_pages"))
    details = interventions_with_technician(rows_for_keys(jobs, rows, ["id"]), users)
    return rows.join(details, "id").select(
        "request", "position", "id", "reference", "title", "status", "planned_at", "started_at", "technician", "total_rows", "total_pages")


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

_PAGE = """
SELECT {k} AS request, row_number() OVER (ORDER BY {order}, j.id) AS position, j.id, reference, title, status, planned_at, started_at,
       CASE WHEN u.id IS NOT NULL THEN {{'id': u.id, 'full_name': u.full_name, 'email': u.email}} END AS technician,
       count(*) OVER () AS total_rows, CAST(ceil(count(*) OVER () / {size}.0) AS BIGINT) AS total_pages
FROM interventions j LEFT JOIN users u ON u.id = j.technician_id
WHERE {where} QUALIFY position BETWEEN {first} AND {last}
"""
JOB_LIST_SQL = " UNION ALL ".join(f"({_PAGE.format(**page)})" for page in [
    dict(k=1, order="title DESC NULLS FIRST", size=20, first=1, last=20,
         where="lower(reference) LIKE '%chaudière%' OR lower(title) LIKE '%chaudière%'"),
    dict(k=2, order="started_at DESC NULLS FIRST", size=5, first=6, last=10,
         where="j.technician_id = (SELECT id FROM users WHERE lower(email) = 'pool.techniciens@hq.example.net')"),
    dict(k=3, order="planned_at", size=20, first=1, last=20, where="status = 'COMPLETED'"),
])
