"""Declared schemas of every table the package reads or writes.

Sources are always read with these schemas, never with inference.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COORD = DecimalType(9, 6)
SECONDS_2DP = DecimalType(12, 2)
RATIO_2DP = DecimalType(5, 2)

# Job lifecycle, in order, and the two derived groups of statuses.
STATUSES = ["SCHEDULED", "IN_PROGRESS", "COMPLETED", "VALIDATED"]
OPEN_STATUSES = ["SCHEDULED", "IN_PROGRESS"]
DONE_STATUSES = ["COMPLETED", "VALIDATED"]
MODES = ["AUTO", "MANUAL"]
ROLES = ["ADMIN", "DISPATCHER", "TECH"]


def _f(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


JOB_TIME_COLUMNS = ["planned_at", "started_at", "completed_at", "validated_at", "created_at", "updated_at"]

JOB_COLUMNS = [
    "id", "reference", "title", "description", "status", "assignment_mode",
    "planned_at", "started_at", "completed_at", "validated_at", "technician_id",
    "latitude", "longitude", "created_at", "updated_at",
]


def _job_fields(coord_type):
    return [
        _f("id", LongType()), _f("reference", StringType()), _f("title", StringType()),
        _f("description", StringType()), _f("status", StringType()),
        _f("assignment_mode", StringType()), _f("planned_at", TimestampType()),
        _f("started_at", TimestampType()), _f("completed_at", TimestampType()),
        _f("validated_at", TimestampType()), _f("technician_id", LongType()),
        _f("latitude", coord_type), _f("longitude", coord_type),
        _f("created_at", TimestampType()), _f("updated_at", TimestampType()),
    ]


INTERVENTIONS = StructType(_job_fields(COORD))

USERS = StructType([
    _f("id", LongType()), _f("email", StringType()), _f("full_name", StringType()),
    _f("role", StringType()), _f("created_at", TimestampType()),
])

# One flat row image per insert, update or delete, with the source offset as seq.
CHANGE_EVENT = StructType(_job_fields(DoubleType()) + [
    _f("op", StringType()), _f("source_ts_ms", TimestampType()), _f("seq", LongType()),
])

CHANGE_MESSAGES = StructType([
    _f("topic", StringType()), _f("partition", IntegerType()), _f("offset", LongType()),
    _f("msg_key", StringType()), _f("msg_value", StringType()), _f("broker_ts", TimestampType()),
])

RECOMMENDATION_REQUESTS = StructType([
    _f("request_id", LongType()), _f("title", StringType()), _f("description", StringType()),
    _f("latitude", DoubleType()), _f("longitude", DoubleType()),
])

JOB_COMMANDS = StructType([
    _f("seq", LongType()), _f("action", StringType()), _f("id", LongType()),
    _f("reference", StringType()), _f("title", StringType()), _f("description", StringType()),
    _f("planned_at", TimestampType()), _f("assignment_mode", StringType()),
    _f("technician_id", LongType()), _f("latitude", DoubleType()), _f("longitude", DoubleType()),
    _f("actor_email", StringType()),
])

STATUS_COMMANDS = StructType([
    _f("seq", LongType()), _f("id", LongType()), _f("status", StringType()),
    _f("actor_email", StringType()), _f("at", TimestampType()),
])

USER_COMMANDS = StructType([
    _f("seq", LongType()), _f("action", StringType()), _f("id", LongType()),
    _f("email", StringType()), _f("full_name", StringType()), _f("role", StringType()),
])

JOB_IMPORTS = StructType([
    _f("reference", StringType()), _f("title", StringType()), _f("description", StringType()),
    _f("status", StringType()), _f("assignment_mode", StringType()),
    _f("planned_at", TimestampType()), _f("started_at", TimestampType()),
    _f("completed_at", TimestampType()), _f("validated_at", TimestampType()),
    _f("technician_email", StringType()), _f("latitude", DoubleType()),
    _f("longitude", DoubleType()), _f("created_at", TimestampType()),
    _f("updated_at", TimestampType()),
])

USER_IMPORTS = StructType([
    _f("email", StringType()), _f("full_name", StringType()), _f("role", StringType()),
])

# Stored analytics views.
DAILY_METRICS = StructType([
    _f("metric_date", DateType()), _f("status", StringType()), _f("total_count", LongType()),
    _f("avg_completion_seconds", SECONDS_2DP), _f("validation_ratio", RATIO_2DP),
    _f("last_refreshed_at", TimestampType()),
])

TECHNICIAN_LOAD = StructType([
    _f("technician_id", LongType()), _f("open_count", LongType()),
    _f("completed_today", LongType()), _f("avg_completion_seconds", SECONDS_2DP),
    _f("last_refreshed_at", TimestampType()),
])

GEO_VIEW = StructType([
    _f("intervention_id", LongType()), _f("latitude", COORD), _f("longitude", COORD),
    _f("status", StringType()), _f("technician_id", LongType()),
    _f("planned_at", TimestampType()), _f("updated_at", TimestampType()),
])

# Change events decoded from broker records, keyed by their broker position.
DECODED_EVENT = StructType([
    _f("topic", StringType()), _f("partition", IntegerType()), _f("offset", LongType()),
] + _job_fields(DoubleType()) + [_f("op", StringType()), _f("source_ts_ms", TimestampType())])

TABLES = {
    "interventions": INTERVENTIONS,
    "users": USERS,
    "intervention_changes": CHANGE_EVENT,
    "change_messages": CHANGE_MESSAGES,
    "recommendation_requests": RECOMMENDATION_REQUESTS,
    "job_commands": JOB_COMMANDS,
    "status_commands": STATUS_COMMANDS,
    "user_commands": USER_COMMANDS,
    "job_imports": JOB_IMPORTS,
    "user_imports": USER_IMPORTS,
}

VIEWS = {
    "daily_metrics": DAILY_METRICS,
    "technician_load": TECHNICIAN_LOAD,
    "geo_view": GEO_VIEW,
}

__all__ = [
    "COORD", "SECONDS_2DP", "RATIO_2DP", "STATUSES", "OPEN_STATUSES",
    "DONE_STATUSES", "MODES", "ROLES", "JOB_COLUMNS", "JOB_TIME_COLUMNS", "TABLES", "VIEWS",
]
