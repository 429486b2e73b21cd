"""Batch command jobs against sequential one-command-at-a-time models."""

import os

import pytest

from fieldops.operators import dispatch
from fieldops.sources.tables import Tables
from tests import models


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_auto_assign_matches_greedy_loop(spark, base):
    t = Tables(spark, base)
    got = {r.id: r.technician_id for r in dispatch.auto_assign(t.interventions, t.users).collect()}
    want = models.auto_assign(models.rows(base, "interventions"), models.rows(base, "users"))
    assert got == want


def test_user_import_matches_model(spark, base):
    from fieldops.operators import imports
    t = Tables(spark, base)
    table, rejected = imports.import_users(t.users, t.user_imports)
    rows = table.collect()
    existing, new = models.import_users(models.rows(base, "users"), models.rows(base, "user_imports"))
    by_key = {r.email.lower(): r for r in rows}
    assert len(rows) == len(existing) + len(new)
    assert len({r.id for r in rows}) == len(rows)
    for k, u in existing.items():
        assert (by_key[k].id, by_key[k].full_name, by_key[k].role) == (u["id"], u["full_name"], u["role"])
    old_max = max(u["id"] for u in models.rows(base, "users"))
    for r in new:
        assert by_key[r["email"].lower()].id > old_max
    imported = models.rows(base, "user_imports")
    repeated = {r["email"].lower() for r in imported
                if sum(1 for x in imported if x["email"].lower() == r["email"].lower()) > 1}
    assert {r.email.lower() for r in rejected.collect()} == repeated


def test_job_import_keeps_identity_and_takes_fields(spark, base):
    from fieldops.operators import imports
    t = Tables(spark, base)
    table, rejected = imports.import_interventions(t.interventions, t.job_imports, t.users)
    rows = {r.reference.lower(): r for r in table.collect()}
    jobs = {j["reference"].lower(): j for j in models.rows(base, "interventions")}
    imported = models.rows(base, "job_imports")
    keys = [r["reference"].lower() for r in imported]
    emails = {u["email"]: u["id"] for u in models.rows(base, "users")}
    assert len({r.id for r in rows.values()}) == len(rows)
    for r in imported:
        k = r["reference"].lower()
        got = rows[k] if keys.count(k) == 1 else None
        if got is None:
            continue
        if k in jobs:
            assert (got.id, got.reference) == (jobs[k]["id"], jobs[k]["reference"])
        assert got.title == r["title"] and got.status == r["status"]
        assert got.technician_id == emails.get(r["technician_email"])
    assert rejected.count() == sum(1 for k in keys if keys.count(k) > 1)
    new_keys = {k for k in keys if keys.count(k) == 1 and k not in jobs}
    assert len(rows) == len(jobs) + len(new_keys)
