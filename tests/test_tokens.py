"""Redeeming change tokens against a model that takes one presentation at a time.
All tokens, users and addresses are made up."""

import datetime as dt
import hashlib
import json
import random

from courtside.operators import skew
from courtside.operators.token_changes import KINDS, redeem_tokens
from courtside.schema import SCHEMAS
from courtside.sources.league import load_league
from tests import fixtures, serial

T = dt.datetime(2026, 6, 5, 12)
ROUTE = {"password": "/register/confirm", "phone": "/user/setPhone/confirm"}


def _token(kind: str, n: int) -> str:
    return f"{list(KINDS).index(kind)}{n:03d}" * 16


def _world(rng: random.Random) -> tuple[dict[str, list], list, list]:
    """Issued tokens, requests and opened links.  Few addresses, so that accounts
    take over what others leave."""
    users = fixtures.tables()["users"]
    addresses = [u["email"] for u in users] + ["free@example.com", "FREE@example.com ", "spare@example.com"]
    issued = {table: [] for table, *_ in KINDS.values()}
    shown = {kind: [] for kind in KINDS}
    for kind, (table, *_) in KINDS.items():
        for n in range(1, 28):
            token = _token(kind, n)
            expires = T + dt.timedelta(seconds=rng.choice([5, 50, 500, 5000]))
            value = rng.choice(addresses) if kind == "mail" else f"{kind}-{n}"
            status = rng.choice(["pending"] * 8 + ["used", "expired"])
            issued[table].append((n, rng.choice([*users, {"id": 99}])["id"], hashlib.sha256(bytes.fromhex(token)).hexdigest(), T, expires, status, value))
            shown[kind] += [token] * rng.choice([1, 1, 2, 3])
        shown[kind] += ["zz", "0" * 64, None]
        rng.shuffle(shown[kind])
    requests = []
    for token in shown["password"] + shown["phone"]:
        kind = "phone" if token in shown["phone"] and (token or "")[:1] == "1" else "password"
        body = json.dumps({"token": token or "", "new_password": "p"} if kind == "password" else {"token": token})
        requests.append([T, "POST", ROUTE[kind], fixtures.TOKEN[5], body])
    rng.shuffle(requests)
    requests = [(i, T + dt.timedelta(seconds=rng.randint(0, 60)), *r[1:]) for i, r in enumerate(requests)]
    links = [(i, T + dt.timedelta(seconds=rng.randint(0, 60)), token) for i, token in enumerate(shown["mail"])]
    return issued, requests, links


def _one_by_one(issued: dict[str, list], requests: list, links: list) -> tuple[dict, dict, dict]:
    users = {u["id"]: dict(u) for u in fixtures.tables()["users"]}
    tokens = {(kind, row[2]): list(row) for kind, (table, *_) in KINDS.items() for row in issued[table]}
    names = [("path", dict(zip(("request_id", "received_at", "method", "path", "token", "body"), r, strict=True))) for r in requests]
    shown = []
    for _, r in names:
        outcome, _, payload = serial.ingest(r)
        reason = serial.rule(serial.route_of(r), payload) if outcome == "ok" else outcome
        shown.append(("phone" if r["path"] == ROUTE["phone"] else "password", r["request_id"], r["received_at"], reason, (payload or {}).get("token")))
    shown += [("mail", i, at, None, token) for i, at, token in links]
    outcomes = {}
    for kind, seq, at, reason, token in shown:
        row = tokens.get((kind, serial.digest(token)))
        result = reason or "invalid_token"
        if not reason and row and row[5] == "pending":
            if at > row[4] or (kind == "password" and at == row[4]):
                row[5] = "pending" if kind == "password" else "expired"
            elif kind == "mail" and any(serial.fold(u["email"]) == serial.fold(row[6]) and u["id"] != row[1] for u in users.values()):
                result = "conflict"
            else:
                result, row[5] = "applied", "used"
                if row[1] in users:
                    users[row[1]][KINDS[kind][2]] = row[6]
                elif kind == "mail":
                    users[row[1]] = {"id": row[1], "email": row[6]}
        outcomes[kind, seq] = result
    return outcomes, users, {(kind, row[0]): row[5] for (kind, _), row in tokens.items()}


def test_redeeming_equals_one_presentation_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(skew, "LAG_RANGE", 7)
    issued, requests, links = _world(random.Random(1))
    frames = {table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in issued.items()}
    result = redeem_tokens(
        load_league(spark, fixtures.write()), spark.createDataFrame(requests, SCHEMAS["requests"]), frames,
        spark.createDataFrame(links, SCHEMAS["mail_confirmations"]),
    )
    outcomes, users, statuses = _one_by_one(issued, requests, links)
    found = {(r["kind"], r["seq"]): r["outcome"] for r in result.outcomes.collect()}
    assert [(k, found.get(k), v) for k, v in outcomes.items() if found.get(k) != v][:5] == [] and len(found) == len(outcomes)
    assert {"applied", "conflict", "invalid_token"} <= set(found.values())
    for r in result.league["users"].collect():
        assert (r["email"], r["phone"], r["password_hash"]) == tuple(users[r["id"]][c] for c in ("email", "phone", "password_hash"))
    assert {(kind, r["id"]): r["status"] for kind, (table, *_) in KINDS.items() for r in result.extras[table].collect()} == statuses


def test_only_contested_addresses_are_judged_in_passes(spark, monkeypatch):
    """Accounts and addresses are made up for the test."""
    from courtside.operators import token_changes

    users = spark.createDataFrame([(i, f"old{i}@example.com") for i in range(50)], "id long, email string")
    rows = [(i, i, f"new{i}@example.com", i) for i in range(10, 50)]  # nobody else wants these
    rows += [(1, 1, "old2@example.com", 100), (2, 2, "free@example.com", 101), (3, 3, "OLD2@example.com", 102), (4, 4, "old10@example.com", 103)]
    claims = spark.createDataFrame(rows, "token_id long, user_id long, value string, seq long")
    judged, real = [], token_changes.last_before

    def counted(asks, facts, *names):
        judged.append(asks.count() + facts.count())
        return real(asks, facts, *names)

    monkeypatch.setattr(token_changes, "last_before", counted)
    free = {r["seq"] for r in token_changes._free_claims(claims, users).collect()}
    assert free == {*range(10, 50), 101, 102, 103}
    assert max(judged) <= 12
