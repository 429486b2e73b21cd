"""Apply command batches, imports and retention to stored tables.

Each run writes the changed tables as new committed versions in a ``TableStore``, writes the
decisions (and the rejected subset) beside them, and returns the stored decisions. The stored
copy cuts the lineage of the command plans, so readers downstream do not recompute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.commands import CommandResult
from fieldops.operators.imports import retain_newest
from fieldops.sources.store import TableStore


def publish(result: CommandResult, store: TableStore, decisions_name: str = "decisions") -> DataFrame:
    """Write the changed tables, the decisions and the rejected commands; return the decisions."""
    store.write_many({**result.tables, decisions_name: result.decisions})
    decisions = store.read(decisions_name)
    store.write("rejected", decisions.where(F.col("reason").isNotNull()))
    return decisions


def publish_import(table_name: str, table: DataFrame, rejected: DataFrame, store: TableStore) -> DataFrame:
    """Write an imported table and its rejected rows; return the stored table."""
    store.write(table_name, table)
    store.write("rejected", rejected)
    return store.read(table_name)


def apply_retention(jobs: DataFrame, store: TableStore, n: int = 100, geo: DataFrame | None = None) -> dict:
    """Keep the newest ``n`` jobs and their map points; stores and returns the number deleted."""
    kept, deleted = retain_newest(jobs, n)
    store.write_many({"interventions": kept, "deletions": deleted.agg(F.count("*").alias("deleted_count"))})
    kept = store.read("interventions")
    if geo is not None:
        store.write("geo_view", geo.join(kept.select(F.col("id").alias("intervention_id")), "intervention_id", "left_semi"))
    return {"kept": kept, "deleted_count": store.read("deletions").first()["deleted_count"]}


def store_validation(checked: DataFrame, store: TableStore) -> DataFrame:
    """Write valid and rejected commands apart; return both, read back."""
    from fieldops.operators.quality import split_valid

    valid, rejected = split_valid(checked)
    store.write_many({"valid": valid, "rejected": rejected})
    return store.read("valid").unionByName(store.read("rejected"))
