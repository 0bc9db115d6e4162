"""All requests about matches and crews in one order, against a model that takes
one request at a time."""

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtside.operators import crew_log as crews
from courtside.sources.league import load_league, load_requests
from tests import fixtures, serial
from tests.conftest import data_root


def busy_log(seed: int = 35) -> str:
    """The made-up league with an invented log in which a few referees and admins
    keep changing the same few matches."""
    folder, rng = fixtures.write(), random.Random(seed)
    asked = {
        "/admin/match/assign": lambda m, r: {"match_id": m, "referee_id": r, "role": rng.choice(["crew_chief", "umpire", "crew_chief", "coach"])},
        "/referee/assignment/respond": lambda m, r: {"match_id": m, "accept": rng.random() < 0.8},
        "/referee/assignment/cancel": lambda m, r: {"match_id": m},
        "/admin/match/assignment/revoke": lambda m, r: {"match_id": m, "referee_id": r},
        "/admin/assignment/noshow": lambda m, r: {"match_id": m, "referee_id": r},
        "/admin/match/cancel": lambda m, r: {"match_id": m},
        "/referee/match/score": lambda m, r: {"match_id": m, "home_team_points": rng.randint(0, 99), "away_team_points": 1},
    }
    weights = [6, 9, 1, 1, 1, 2, 9]
    old = fixtures.tables()
    admins = [u["id"] for u in old["users"] if u["role"] == "admin"]
    referees = [u for u in old["users"] if u["role"] == "referee"]
    when = max(r["received_at"] for r in old["requests"])
    rows = []
    for i in range(400):
        path = rng.choices(list(asked), weights)[0]
        referee = rng.choice(referees)
        caller = rng.choice(admins) if path.startswith("/admin") else referee["id"]
        body = asked[path](rng.choice([1, 2, 3, 4, 5, 5, 99]), referee["referee_id"])
        rows.append({"request_id": 2 * i, "received_at": when, "method": "POST", "path": path, "token": fixtures.TOKEN.get(caller), "body": json.dumps(body)})
    # Most referees start without an assignment, so that there is something to do.
    kept = [a for a in old["match_assignments"] if rng.random() < 0.5]
    for name, table in (("requests", rows), ("match_assignments", kept)):
        pq.write_table(pa.Table.from_pylist(table, schema=fixtures.SCHEMAS[name]), os.path.join(folder, f"{name}.parquet"))
    return folder


def one_by_one(t: dict) -> tuple[dict, dict, dict, dict]:
    """Outcome per request, changes, final assignment and match statuses."""
    users, matches = serial.user_by_id(t), serial._matches(t)
    referees = {u["referee_id"] for u in t["users"] if u["referee_id"] is not None}
    pairs = {(a["match_id"], a["referee_id"]): [a["assignment_status"], a["role"]] for a in sorted(t["match_assignments"], key=lambda a: -a["id"])}
    outcomes, changes = {}, {}
    for r, pre, caller, p in serial.commands(t, list(crews.KINDS)):
        route, number = serial.route_of(r), r["request_id"]
        own = users.get(caller, {}).get("referee_id")
        match = matches.get(p.get("match_id"))
        key = p.get("match_id"), own if route in (crews.RESPOND, crews.REFEREE_CANCEL, crews.SCORE) else p.get("referee_id")
        status, role = pairs.get(key, [None, None])
        licensed = not pre and route != crews.CANCEL and serial.licence_ok(t, key[1], r["received_at"].date())
        new = {}
        if pre:
            outcome = pre
        elif route in (crews.ASSIGN, crews.RESPOND) and not licensed:
            outcome = "forbidden"
        elif route == crews.ASSIGN:
            missing = match is None or key[1] not in referees
            outcome = "not_found" if p["role"] not in serial.ROLES else "conflict" if status else "constraint" if missing else "applied"
            new = {key: "pending"}
        elif route == crews.CANCEL:
            outcome = "not_found" if match is None or match["status"] == "cancelled" else "applied"
            new = {k: "cancelled" for k, (s, _) in pairs.items() if k[0] == key[0] and s != "cancelled"}
            if outcome == "applied":
                match["status"] = "cancelled"
        elif route == crews.SCORE:
            allowed = licensed and status == "accepted" and role == 1 and match and match["match_end"] <= r["received_at"]
            outcome = "forbidden" if not allowed else "not_found" if match["status"] == "completed" else "applied"
            if outcome == "applied":
                match["status"] = "completed"
        else:
            needs, gives = {
                crews.RESPOND: (["pending"], "accepted" if p.get("accept") else "declined"), crews.REFEREE_CANCEL: (["accepted"], "cancelled"),
                crews.ADMIN_REVOKE: (["pending", "accepted", "declined", "noshow"], "cancelled"), crews.NOSHOW: (["accepted"], "noshow"),
            }[route]
            outcome = "applied" if status in needs else "not_found"
            new = {key: gives}
        outcomes[number] = outcome
        for k, after in new.items() if outcome == "applied" else ():
            changes[(*k, number)] = (pairs.get(k, [None])[0], after, r["received_at"], caller)
            pairs[k] = [after, serial.ROLES.get(p.get("role")) if k not in pairs else pairs[k][1]]
    return outcomes, changes, {k: s for k, (s, _) in pairs.items()}, {k: m["status"] for k, m in matches.items()}


@pytest.mark.parametrize("name", ["busy", "odd"])
def test_the_log_gives_what_one_request_at_a_time_gives(spark, name):
    folder = busy_log() if name == "busy" else os.path.join(data_root(), name)
    outcomes, changes, statuses, matches = one_by_one(serial.load(folder))
    found = crews.crew_log(load_league(spark, folder), load_requests(spark, folder))
    got = {r["request_id"]: r["outcome"] for r in found.result.outcomes.collect()}
    assert [(k, got.get(k), v) for k, v in outcomes.items() if got.get(k) != v][:5] == [] and len(got) == len(outcomes)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.timeline.collect()} == changes
    after = found.result.league
    final = {((r["match_id"], r["referee_id"]), r["assignment_status"]) for r in after["match_assignments"].collect()}
    assert set(statuses.items()) <= final
    assert {r["id"]: r["status"] for r in after["matches"].orderBy("id", ascending=False).collect()} == matches
    if name == "busy":
        assert found.result.outcomes.where("kind = 'submit_scores' AND outcome = 'applied'").count() == 4
