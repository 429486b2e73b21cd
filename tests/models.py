"""Straightforward sequential models of the batch jobs, one command at a time, for testing."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

STATUSES = ["SCHEDULED", "IN_PROGRESS", "COMPLETED", "VALIDATED"]
STEP_COLUMN = {"IN_PROGRESS": "started_at", "COMPLETED": "completed_at", "VALIDATED": "validated_at"}
TRIM = "".join(chr(i) for i in range(0x21))


def rows(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def actor_index(users):
    idx = {}
    for u in sorted(users, key=lambda u: u["id"]):
        idx.setdefault(u["email"].lower(), u)
    return idx


def status_changes(jobs, commands, users):
    state = {j["id"]: dict(j) for j in jobs}
    actors = actor_index(users)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        job = state.get(c["id"])
        actor = actors.get((c["actor_email"] or "").lower())
        target = c["status"]
        if target not in STATUSES:
            out[c["seq"]] = ("invalid_status", job["status"] if job else None)
            continue
        if job is None:
            out[c["seq"]] = ("not_found", None)
            continue
        if actor is None or (actor["role"] == "TECH" and (target == "VALIDATED" or job["technician_id"] != actor["id"])):
            out[c["seq"]] = ("forbidden", job["status"])
            continue
        if target == job["status"]:
            out[c["seq"]] = (None, job["status"])
            continue
        cur = STATUSES.index(job["status"]) if job["status"] in STATUSES else None
        if cur is None or STATUSES.index(target) != cur + 1:
            out[c["seq"]] = ("illegal_transition", job["status"])
            continue
        if target == "IN_PROGRESS" and job["technician_id"] is None:
            out[c["seq"]] = ("technician_required", job["status"])
            continue
        job["status"] = target
        col = STEP_COLUMN[target]
        if job[col] is None:
            job[col] = c["at"]
        job["updated_at"] = c["at"]
        out[c["seq"]] = (None, target)
    return out, state


def auto_assign(jobs, users):
    techs = sorted(u["id"] for u in users if u["role"] == "TECH")
    load = {t: 0 for t in techs}
    for j in jobs:
        if j["technician_id"] in load and j["status"] in ("SCHEDULED", "IN_PROGRESS"):
            load[j["technician_id"]] += 1
    out = {}
    for j in sorted((j for j in jobs if j["technician_id"] is None and j["status"] == "SCHEDULED"),
                    key=lambda j: j["id"]):
        best = min(techs, key=lambda t: (load[t], t))
        out[j["id"]] = best
        load[best] += 1
    return out


def _blank_user(v):
    return v is None or re.fullmatch(r"[\s   \x00-\x20]*", v) is not None


def user_invalid(c) -> bool:
    email, name, role = c["email"], c["full_name"], c["role"]
    bad = _blank_user(email)
    if not bad:
        bad = bool(re.search(r"[\s   ]", email)) or re.fullmatch(r"[^@]+@[^@]+", email) is None
    bad = bad or (email is not None and len(email) > 320)
    bad = bad or _blank_user(name) or len(name) > 120
    bad = bad or (role is not None and len(role) > 20)
    bad = bad or (not _blank_user(role) and role.strip(TRIM).upper() not in ("ADMIN", "DISPATCHER", "TECH"))
    return bad


def create_users(users, commands):
    taken = {u["email"].lower() for u in users}
    next_id = max([u["id"] for u in users] or [0])
    out = {}
    for c in sorted((c for c in commands if c["action"] == "create"), key=lambda c: c["seq"]):
        if user_invalid(c):
            out[c["seq"]] = ("invalid", None)
            continue
        email = re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", c["email"])
        if email.lower() in taken:
            out[c["seq"]] = ("duplicate_email", None)
            continue
        taken.add(email.lower())
        next_id += 1
        out[c["seq"]] = (None, next_id)
    return out


def delete_users(users, commands):
    alive = {u["id"]: u["role"] for u in users}
    admins = sum(1 for r in alive.values() if r == "ADMIN")
    out = {}
    for c in sorted((c for c in commands if c["action"] == "delete"), key=lambda c: c["seq"]):
        uid = c["id"]
        if uid is None or uid not in alive:
            out[c["seq"]] = "not_found"
            continue
        if alive[uid] == "ADMIN" and admins <= 1:
            out[c["seq"]] = "last_admin"
            continue
        if alive[uid] == "ADMIN":
            admins -= 1
        del alive[uid]
        out[c["seq"]] = None
    return out


def delete_jobs(jobs, commands, users):
    alive = {j["id"] for j in jobs}
    actors = actor_index(users)
    out = {}
    for c in sorted((c for c in commands if c["action"] == "delete"), key=lambda c: c["seq"]):
        a = actors.get((c["actor_email"] or "").lower())
        if a is None or a["role"] not in ("ADMIN", "DISPATCHER"):
            out[c["seq"]] = "forbidden"
        elif c["id"] is None or c["id"] not in alive:
            out[c["seq"]] = "not_found"
        else:
            alive.discard(c["id"])
            out[c["seq"]] = None
    return out


def is_finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def _java_trim(v):
    return None if v is None else v.strip(TRIM)


def _job_edit_invalid(c) -> bool:
    def out(x, limit):
        return x is not None and not math.isnan(x) and (x < -limit or x > limit)
    title = c["title"]
    return (title is None or _java_trim(title) == "" or len(title) > 160
            or (c["description"] is not None and len(c["description"]) > 4000)
            or c["planned_at"] is None or c["assignment_mode"] is None
            or out(c["latitude"], 90) or out(c["longitude"], 180))


def open_loads(jobs, users):
    techs = sorted(u["id"] for u in users if u["role"] == "TECH")
    load = {t: 0 for t in techs}
    for j in jobs:
        if j["technician_id"] in load and j["status"] in ("SCHEDULED", "IN_PROGRESS"):
            load[j["technician_id"]] += 1
    return load


def update_jobs(jobs, commands, users):
    known = {j["id"] for j in jobs}
    actors = actor_index(users)
    tech_ids = {u["id"] for u in users if u["role"] == "TECH"}
    load = open_loads(jobs, users)
    least = min(load, key=lambda t: (load[t], t)) if load else None
    out, applied = {}, {}
    for c in sorted((c for c in commands if c["action"] == "update"), key=lambda c: c["seq"]):
        a = actors.get((c["actor_email"] or "").lower())
        # A command without a valid mode assigns nobody.
        tech = {"AUTO": least, "MANUAL": c["technician_id"]}.get(c["assignment_mode"])
        if a is None or a["role"] not in ("ADMIN", "DISPATCHER"):
            out[c["seq"]] = ("forbidden", tech)
        elif _job_edit_invalid(c):
            out[c["seq"]] = ("invalid", tech)
        elif c["id"] is None or c["id"] not in known:
            out[c["seq"]] = ("not_found", tech)
        elif c["assignment_mode"] != "AUTO" and c["technician_id"] is not None and c["technician_id"] not in tech_ids:
            out[c["seq"]] = ("unknown_technician", tech)
        else:
            out[c["seq"]] = (None, tech)
            desc = _java_trim(c["description"])
            applied[c["id"]] = {"title": _java_trim(c["title"]), "description": desc or None,
                                "technician_id": tech, "assignment_mode": c["assignment_mode"]}
    return out, applied


def _strip(v):
    return None if v is None else re.sub(r"^[\s\x85\xa0  -     　\x1c-\x1f]+|"
                                         r"[\s\x85\xa0  -     　\x1c-\x1f]+$",
                                         "", v)


def _role(v):
    r = _java_trim(v)
    return "TECH" if not r else r.upper()


def update_users(users, commands):
    owner = {}
    for u in users:
        owner.setdefault(u["email"].lower(), set()).add(u["id"])
    ids = {u["id"] for u in users}
    given = {}
    out = {}
    for c in sorted((c for c in commands if c["action"] == "update"), key=lambda c: c["seq"]):
        email = _strip(c["email"])
        norm = (email, _role(c["role"]))
        if user_invalid(c):
            out[c["seq"]] = ("invalid",) + norm
        elif c["id"] is None or c["id"] not in ids:
            out[c["seq"]] = ("not_found",) + norm
        elif owner.get(email.lower(), set()) - {c["id"]} or given.get(email.lower(), c["id"]) != c["id"]:
            out[c["seq"]] = ("duplicate_email",) + norm
        else:
            given.setdefault(email.lower(), c["id"])
            out[c["seq"]] = (None,) + norm
    return out


def import_users(users, imports):
    from collections import Counter
    counts = Counter(r["email"].lower() for r in imports)
    by_key = {u["email"].lower(): dict(u) for u in users}
    new = []
    for r in imports:
        k = r["email"].lower()
        if counts[k] > 1:
            continue
        if k in by_key:
            by_key[k]["full_name"], by_key[k]["role"] = r["full_name"], r["role"]
        else:
            new.append(r)
    return by_key, new
