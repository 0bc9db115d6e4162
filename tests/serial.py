"""A plain-Python, one-request-at-a-time model of the request log's effects.

It walks the log in request_id order with ordinary dicts as tables, so it is
slow but obviously serial.  The tests compare the Spark batch operators,
which never process commands one by one, against it.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import re

import pyarrow.parquet as pq

from courtside.operators.ingest import CONFIRMATION_FIELDS, ROUTES, TOKEN_ROUTES

MAX_BODY = 1024 * 1024
LEVELS = ("fiba", "plk", "centralna", "okregowa", "stazysta")
KINDS = {"fiba": 1, "plk": 2, "centralna": 3, "okregowa": 4, "stazysta": 5}
ROLES = {"crew_chief": 1, "umpire": 2}
EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
HEX = re.compile(r"([0-9a-fA-F]{2})*")
RFC = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))")


def load(root: str) -> dict[str, list[dict]]:
    names = [
        "users", "licenses", "availability", "teams", "venues", "matches", "match_assignments",
        "wages", "payouts", "reviews", "auth_tokens", "requests",
    ]
    return {n: pq.read_table(f"{root}/{n}.parquet").to_pylist() for n in names}


def fold(s: str | None) -> str | None:
    return None if s is None else s.rstrip(" ").lower()


def route_of(r: dict) -> str:
    return f"{r['method']} {r['path'].split('?', 1)[0]}"


def log(t: dict) -> list[dict]:
    """The log once per request id, in request_id order."""
    seen = {}
    for r in t["requests"]:
        seen.setdefault(r["request_id"], r)
    return [seen[k] for k in sorted(seen)]


# --- ingest and value rules ---------------------------------------------------------


def _reject_constant(_):
    raise ValueError("not JSON")


def _kind_ok(v, kind: str) -> bool:
    if v is None:
        return True
    if kind == "str":
        return isinstance(v, str)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
    if kind == "float":
        return isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool)
    if kind == "bool":
        return isinstance(v, bool)
    if kind == "int_array":
        return isinstance(v, list) and all(x is None or _kind_ok(x, "int") for x in v)
    if kind == "confirmations":
        if not isinstance(v, list):
            return False
        allowed = {n for n, _ in CONFIRMATION_FIELDS}
        kinds = dict(CONFIRMATION_FIELDS)
        for item in v:
            if item is None:
                continue
            if not isinstance(item, dict) or set(item) - allowed:
                return False
            if not all(_kind_ok(item.get(n), kinds[n]) for n in item):
                return False
        return True
    raise ValueError(kind)


def ingest(r: dict) -> tuple[str, list[str], dict | None]:
    body = r["body"]
    fields = ROUTES[route_of(r)]
    if body is not None and len(body.encode("utf-8")) > MAX_BODY:
        return "too_large", [], None
    try:
        obj = json.loads(body, parse_constant=_reject_constant, parse_float=decimal.Decimal) if body is not None else None
    except ValueError:
        return "invalid_json", [], None
    if not isinstance(obj, dict):
        return "invalid_json", [], None
    kinds = {f.name: f.kind for f in fields}
    if set(obj) - set(kinds):
        return "invalid_json", [], None
    if not all(_kind_ok(v, kinds[k]) for k, v in obj.items()):
        return "invalid_json", [], None
    missing = [f.name for f in fields if f.required and (obj.get(f.name) is None or obj.get(f.name) == "")]
    if missing:
        return "missing_fields", missing, obj
    return "ok", [], obj


def rfc3339(s) -> dt.datetime | None:
    if not isinstance(s, str):
        return None
    m = RFC.fullmatch(s)
    if not m:
        return None
    try:
        t = dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]))
    except ValueError:
        return None
    if m[7]:
        t += dt.timedelta(microseconds=round(float("0" + m[7]) * 1_000_000))
    if m[8] != "Z":
        off = dt.timedelta(hours=int(m[10]), minutes=int(m[11]))
        t = t - off if m[9] == "+" else t + off
    return t


def iso_date(s) -> dt.date | None:
    if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def rule(route: str, p: dict) -> str | None:
    if route in ("POST /register/", "POST /forgotPassword/") and not EMAIL.fullmatch(p["email"]):
        return "invalid_email"
    if route == "POST /admin/venues":
        b = p["postcode"].encode("utf-8")
        if len(b) != 6 or b[2:3] != b"-":
            return "invalid_payload"
    if route == "POST /user/rate" and not 1 <= p["rating"] <= 5:
        return "invalid_payload"
    if route == "POST /admin/wages" and p["fee"] < 0:
        return "invalid_payload"
    if route in ("POST /admin/wages", "POST /admin/matches") and p["match_level"] not in LEVELS:
        return "invalid_payload"
    if route in ("POST /admin/matches", "POST /admin/match/reschedule"):
        a, b = rfc3339(p["match_start"]), rfc3339(p["match_end"])
        if a is None or b is None or a >= b:
            return "invalid_payload"
    if route in ("POST /referee/availability", "DELETE /referee/availability") and iso_date(p["date"]) is None:
        return "invalid_payload"
    if route in TOKEN_ROUTES and not HEX.fullmatch(p["token"]):
        return "invalid_token"
    return None


# --- sessions -----------------------------------------------------------------


def need_of(path: str) -> str | None:
    p = path.split("?", 1)[0]
    for prefix, need in (("/user", "any"), ("/referee", "referee"), ("/admin", "admin")):
        if p == prefix or p.startswith(prefix + "/"):
            return need
    return None


def digest(token) -> str | None:
    if token is None or not HEX.fullmatch(token):
        return None
    return hashlib.sha256(bytes.fromhex(token)).hexdigest()


def verdict(r: dict, t: dict) -> tuple[str, int | None, int | None]:
    need = need_of(r["path"])
    if need is None:
        return "public", None, None
    h = digest(r["token"])
    live = [s for s in t["auth_tokens"] if s["token_hash"] == h and s["expire_time"] > r["received_at"]] if h else []
    if not live:
        return "unauthorized", None, None
    s = sorted(live, key=lambda s: (-s["expire_time"].timestamp(), s["id"]))[0]
    roles = {u["id"]: u["role"] for u in sorted(t["users"], key=lambda u: -u["id"])}
    role = roles.get(s["user_id"])
    if need == "any" or role == need:
        return "ok", s["user_id"], s["id"]
    return "forbidden", s["user_id"], s["id"]


class Index:
    """Snapshot lookups used by the command models."""

    def __init__(self, t: dict):
        self.t = t
        self.tokens: dict[str, list[dict]] = {}
        for s in t["auth_tokens"]:
            self.tokens.setdefault(s["token_hash"], []).append(s)
        self.roles = {}
        for u in sorted(t["users"], key=lambda u: -u["id"]):
            self.roles[u["id"]] = u["role"]

    def verdict(self, r: dict) -> tuple[str, int | None]:
        need = need_of(r["path"])
        if need is None:
            return "public", None
        h = digest(r["token"])
        live = [s for s in self.tokens.get(h, []) if s["expire_time"] > r["received_at"]] if h else []
        if not live:
            return "unauthorized", None
        s = sorted(live, key=lambda s: (-s["expire_time"].timestamp(), s["id"]))[0]
        role = self.roles.get(s["user_id"])
        if need == "any" or role == need:
            return "ok", s["user_id"]
        return "forbidden", s["user_id"]


def commands(t: dict, routes: list[str], public: bool = False):
    """(request, pre, caller, payload) per command of the routes, in order."""
    idx = Index(t)
    for r in log(t):
        route = route_of(r)
        if route not in routes:
            continue
        payload = {}
        if route in ROUTES:
            out, _, payload = ingest(r)
            if out != "ok":
                yield r, out, None, payload or {}
                continue
            reason = rule(route, payload)
            if reason:
                yield r, reason, None, payload
                continue
        if public:
            yield r, None, None, payload
            continue
        v, caller = idx.verdict(r)
        if v in ("unauthorized", "forbidden"):
            yield r, v, None, payload
            continue
        yield r, None, caller, payload


def max_id(rows, key="id") -> int:
    vals = [x[key] for x in rows if x.get(key) is not None]
    return max(vals) if vals else -1


def user_by_id(t: dict) -> dict:
    out = {}
    for u in sorted(t["users"], key=lambda u: -u["id"]):
        out[u["id"]] = u
    return out


def licence_ok(t: dict, referee_id, day: dt.date) -> bool:
    return referee_id is not None and any(
        lic["referee_id"] == referee_id and lic["expire_at"] >= day for lic in t["licenses"]
    )


# --- command models -----------------------------------------------------------------


def register_users(t):
    known = {}
    for u in sorted(t["users"], key=lambda u: u["id"]):
        known.setdefault(fold(u["email"]), u["id"])
    base = max_id(t["users"])
    out = {}
    for r, pre, _, p in commands(t, ["POST /register/"], public=True):
        if pre:
            out[r["request_id"]] = (pre, None)
            continue
        k = fold(p["email"])
        if k not in known:
            known[k] = base + 1 + r["request_id"]
        out[r["request_id"]] = ("applied", known[k])
    return out


def deactivate_users(t):
    users = user_by_id(t)
    deleted = {i: u["deleted_at"] for i, u in users.items()}
    out = {}
    for r, pre, caller, _ in commands(t, ["DELETE /user/"]):
        if pre:
            out[r["request_id"]] = pre
        elif caller not in users or deleted[caller] is not None:
            out[r["request_id"]] = "not_found"
        else:
            deleted[caller] = r["received_at"]
            out[r["request_id"]] = "applied"
    return out


def apply_token_log(t):
    stored = {s["token_hash"] for s in t["auth_tokens"]}
    out = {}
    for r, pre, _, _ in commands(t, ["POST /user/logout"]):
        h = digest(r["token"])
        if pre:
            out[r["request_id"]] = pre
        elif h not in stored:
            out[r["request_id"]] = "not_found"
        else:
            stored.discard(h)
            out[r["request_id"]] = "applied"
    return out


def add_licenses(t):
    users = user_by_id(t)
    numbers = {x["license_number"] for x in t["licenses"]}
    out = {}
    for r, pre, caller, p in commands(t, ["POST /referee/license"]):
        ref = users.get(caller, {}).get("referee_id")
        if pre:
            o = pre
        elif p["accept"] is not True:
            o = "invalid_payload"
        elif ref is None or p["license_name"] not in KINDS:
            o = "not_found"
        elif p["license_number"] in numbers:
            o = "conflict"
        else:
            numbers.add(p["license_number"])
            o = "applied"
        out[r["request_id"]] = o
    return out


def add_availability(t):
    users = user_by_id(t)
    out = {}
    for r, pre, caller, p in commands(t, ["POST /referee/availability"]):
        ref = users.get(caller, {}).get("referee_id")
        if pre:
            out[r["request_id"]] = pre
        elif not licence_ok(t, ref, r["received_at"].date()):
            out[r["request_id"]] = "forbidden"
        else:
            out[r["request_id"]] = "applied"
    return out


def add_teams(t):
    stored = {(fold(x["name"]), fold(x["city"])) for x in t["teams"]}
    base = max_id(t["teams"])
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/teams"]):
        k = (fold(p.get("name")), fold(p.get("city")))
        if pre:
            out[r["request_id"]] = (pre, None)
        elif k in stored:
            out[r["request_id"]] = ("conflict", None)
        else:
            stored.add(k)
            out[r["request_id"]] = ("applied", base + 1 + r["request_id"])
    return out


def _index_by_name(rows, col):
    out = {}
    for x in sorted(rows, key=lambda x: x["id"]):
        out.setdefault(fold(x[col]), x["id"])
    return out


def schedule_matches(t):
    teams, gyms = _index_by_name(t["teams"], "name"), _index_by_name(t["venues"], "gym_name")
    base = max_id(t["matches"])
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/matches"]):
        if pre:
            out[r["request_id"]] = (pre, None)
        elif None in (teams.get(fold(p["home_team_name"])), teams.get(fold(p["away_team_name"])), gyms.get(fold(p["venue_name"]))):
            out[r["request_id"]] = ("not_found", None)
        else:
            out[r["request_id"]] = ("applied", base + 1 + r["request_id"])
    return out


def _matches(t):
    m = {}
    for x in sorted(t["matches"], key=lambda x: -x["id"]):
        m[x["id"]] = dict(x)
    return m


def reschedule_matches(t):
    m = _matches(t)
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/match/reschedule"]):
        x = m.get(p.get("match_id"))
        new = (rfc3339(p.get("match_start")), rfc3339(p.get("match_end")))
        if pre:
            out[r["request_id"]] = pre
        elif x is None or x["status"] != "scheduled" or (x["match_start"], x["match_end"]) == new:
            out[r["request_id"]] = "not_found"
        else:
            x["match_start"], x["match_end"] = new
            out[r["request_id"]] = "applied"
    return out


def cancel_matches(t):
    m = _matches(t)
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/match/cancel"]):
        x = m.get(p.get("match_id"))
        if pre:
            out[r["request_id"]] = pre
        elif x is None or x["status"] == "cancelled":
            out[r["request_id"]] = "not_found"
        else:
            x["status"] = "cancelled"
            out[r["request_id"]] = "applied"
    return out


def _pairs(t):
    out = {}
    for a in sorted(t["match_assignments"], key=lambda a: -a["id"]):
        out[(a["match_id"], a["referee_id"])] = a["assignment_status"]
    return out


def assign_referees(t):
    pairs = _pairs(t)
    match_ids = {x["id"] for x in t["matches"]}
    refs = {u["referee_id"] for u in t["users"] if u["referee_id"] is not None}
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/match/assign"]):
        k = (p.get("match_id"), p.get("referee_id"))
        if pre:
            o = pre
        elif not licence_ok(t, p["referee_id"], r["received_at"].date()):
            o = "forbidden"
        elif p["role"] not in ROLES:
            o = "not_found"
        elif k in pairs:
            o = "conflict"
        elif k[0] not in match_ids or k[1] not in refs:
            o = "constraint"
        else:
            pairs[k] = "pending"
            o = "applied"
        out[r["request_id"]] = o
    return out


def respond_to_assignments(t):
    users = user_by_id(t)
    pairs = _pairs(t)
    out = {}
    for r, pre, caller, p in commands(t, ["POST /referee/assignment/respond"]):
        ref = users.get(caller, {}).get("referee_id")
        k = (p.get("match_id"), ref)
        if pre:
            o = pre
        elif not licence_ok(t, ref, r["received_at"].date()):
            o = "forbidden"
        elif pairs.get(k) != "pending":
            o = "not_found"
        else:
            pairs[k] = "accepted" if p["accept"] else "declined"
            o = "applied"
        out[r["request_id"]] = o
    return out


def cancel_assignments(t):
    users = user_by_id(t)
    pairs = _pairs(t)
    out = {}
    for r, pre, caller, p in commands(t, ["POST /referee/assignment/cancel", "POST /admin/match/assignment/revoke"]):
        by_referee = route_of(r) == "POST /referee/assignment/cancel"
        ref = users.get(caller, {}).get("referee_id") if by_referee else p.get("referee_id")
        k = (p.get("match_id"), ref)
        s = pairs.get(k)
        if pre:
            o = pre
        elif (by_referee and s != "accepted") or (not by_referee and (s is None or s == "cancelled")):
            o = "not_found"
        else:
            pairs[k] = "cancelled"
            o = "applied"
        out[r["request_id"]] = o
    return out


def mark_noshows(t):
    pairs = _pairs(t)
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/assignment/noshow"]):
        k = (p.get("match_id"), p.get("referee_id"))
        if pre:
            o = pre
        elif pairs.get(k) != "accepted":
            o = "not_found"
        else:
            pairs[k] = "noshow"
            o = "applied"
        out[r["request_id"]] = o
    return out


def add_reviews(t):
    m = _matches(t)
    officiated = {(a["referee_id"], a["match_id"]) for a in t["match_assignments"] if a["assignment_status"] == "accepted"}
    out = {}
    for r, pre, _, p in commands(t, ["POST /user/rate"]):
        x = m.get(p.get("match_id"))
        if pre:
            o = pre
        elif not 1 <= p["rating"] <= 5:
            o = "invalid_payload"
        elif x is None:
            o = "not_found"
        elif x["status"] != "completed":
            o = "invalid_payload"
        elif (p["referee_id"], p["match_id"]) not in officiated:
            o = "forbidden"
        else:
            o = "applied"
        out[r["request_id"]] = o
    return out


def send_payouts(t):
    refs = {a["id"]: a["referee_id"] for a in t["match_assignments"]}
    status = {p["id"]: p["status"] for p in t["payouts"]}
    owner = {p["id"]: refs.get(p["assignment_id"]) for p in t["payouts"]}
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/payouts/sent"]):
        if pre:
            out[r["request_id"]] = (pre, 0)
            continue
        chosen = None if p.get("all") else set(p.get("referee_ids") or [])
        hit = [
            i for i, s in status.items()
            if s == "pending" and owner[i] is not None and (chosen is None or owner[i] in chosen)
        ]
        for i in hit:
            status[i] = "sent"
        out[r["request_id"]] = ("applied" if hit else "not_found", len(hit))
    return out


def reconcile_payouts(t):
    status = {}
    for p in sorted(t["payouts"], key=lambda p: p["status"], reverse=True):
        status[p["id"]] = p["status"]
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/payouts/confirm"]):
        if pre:
            continue
        for pos, c in enumerate(p["confirmations"]):
            pid = (c or {}).get("payout_id")
            if status.get(pid) != "sent":
                out[(r["request_id"], pos)] = "not_found"
            else:
                new = "failed" if (c or {}).get("status") == "failed" else "paid"
                status[pid] = new
                out[(r["request_id"], pos)] = new
    return out


def _blank(v):
    return None if v == "" else v


ADDRESS_PARTS = ("postcode", "city", "street", "street_number", "flat_number")


def _address_base(t):
    ids = [u["address"]["id"] for u in t["users"] if u["address"]] + [v["address"]["id"] for v in t["venues"] if v["address"]]
    ids = [i for i in ids if i is not None]
    return max(ids) if ids else -1


def upsert_addresses(t):
    """(outcomes, {user id: address dict})"""
    users = user_by_id(t)
    addr = {i: (dict(u["address"]) if u["address"] else None) for i, u in users.items()}
    base = _address_base(t)
    out = {}
    for r, pre, caller, p in commands(t, ["POST /user/profile"]):
        vals = {k: _blank(p.get(k)) for k in ADDRESS_PARTS}
        if pre:
            out[r["request_id"]] = pre
        elif caller not in users:
            out[r["request_id"]] = "not_found"
        elif None in (vals["postcode"], vals["city"], vals["street_number"]):
            out[r["request_id"]] = "constraint"
        else:
            old = addr[caller]
            aid = old["id"] if old and old["id"] is not None else base + 1 + r["request_id"]
            addr[caller] = {"id": aid, **vals}
            out[r["request_id"]] = "applied"
    return out, addr


def promote_referees(t):
    """(outcomes with referee id, {user id: (role, phone, referee_id, address)})"""
    users = user_by_id(t)
    state = {
        i: {"role": u["role"], "phone": u["phone"], "referee_id": u["referee_id"], "address": dict(u["address"]) if u["address"] else None}
        for i, u in users.items()
    }
    abase = _address_base(t)
    rbase = max_id(t["users"], "referee_id")
    out = {}
    for r, pre, caller, p in commands(t, ["POST /user/applyReferee"]):
        vals = {k: _blank(p.get(k)) for k in ADDRESS_PARTS}
        phone = _blank(p.get("phone"))
        if pre:
            out[r["request_id"]] = (pre, None)
        elif caller not in users:
            out[r["request_id"]] = ("not_found", None)
        elif None in (phone, vals["postcode"], vals["city"], vals["street_number"]):
            out[r["request_id"]] = ("invalid_payload", None)
        else:
            s = state[caller]
            if s["referee_id"] is None:
                s["referee_id"] = rbase + 1 + r["request_id"]
            old = s["address"]
            aid = old["id"] if old and old["id"] is not None else abase + 1 + r["request_id"]
            s.update(role="referee", phone=phone, address={"id": aid, **vals})
            out[r["request_id"]] = ("applied", s["referee_id"])
    return out, state


def remove_availability(t):
    users = user_by_id(t)
    rows = {(a["referee_id"], a["available_date"]) for a in t["availability"]}
    out = {}
    for r, pre, caller, p in commands(t, ["DELETE /referee/availability"]):
        if pre:
            out[r["request_id"]] = pre
        else:
            rows.discard((users.get(caller, {}).get("referee_id"), iso_date(p["date"])))
            out[r["request_id"]] = "applied"
    return out, rows


def add_wage_versions(t):
    base = max_id(t["wages"])
    out = {}
    for r, pre, _, p in commands(t, ["POST /admin/wages"]):
        if pre:
            out[r["request_id"]] = (pre, None)
        elif p["match_role"] not in ROLES:
            out[r["request_id"]] = ("not_found", None)
        else:
            out[r["request_id"]] = ("applied", base + 1 + r["request_id"])
    return out


def _wage(t, level, role, day):
    cands = [w for w in t["wages"] if w["match_level"] == level and w["role_in_match"] == role and w["valid_from"] <= day]
    return max(cands, key=lambda w: (w["valid_from"], w["id"]), default=None)


def submit_scores(t):
    users = user_by_id(t)
    m = _matches(t)
    chiefs = {
        (a["match_id"], a["referee_id"])
        for a in t["match_assignments"]
        if a["assignment_status"] == "accepted" and a["role"] == 1
    }
    paid = {p["assignment_id"] for p in t["payouts"]}
    out = {}
    for r, pre, caller, p in commands(t, ["POST /referee/match/score"]):
        mid = p.get("match_id")
        ref = users.get(caller, {}).get("referee_id")
        x = m.get(mid)
        if pre:
            out[r["request_id"]] = (pre, mid, 0)
        elif (
            not licence_ok(t, ref, r["received_at"].date())
            or (mid, ref) not in chiefs
            or x is None
            or x["match_end"] > r["received_at"]
        ):
            out[r["request_id"]] = ("forbidden", mid, 0)
        elif x["status"] == "completed":
            out[r["request_id"]] = ("not_found", mid, 0)
        else:
            x["status"] = "completed"
            n = 0
            for a in t["match_assignments"]:
                if a["match_id"] == mid and a["assignment_status"] == "accepted" and a["id"] not in paid:
                    if _wage(t, x["level_of_match"], a["role"], x["match_start"].date()) is not None:
                        paid.add(a["id"])
                        n += 1
            out[r["request_id"]] = ("applied", mid, n)
    return out


def account_status(t):
    probes = {}
    for r in log(t):
        route = route_of(r)
        if route not in ("POST /login", "POST /register/", "POST /forgotPassword/"):
            continue
        o, _, p = ingest(r)
        if o != "ok" or p.get("email") is None:
            continue
        e = p["email"].rstrip(" ")
        k = e.lower()
        probes[k] = min(probes.get(k, e), e)
    active = {}
    for u in sorted(t["users"], key=lambda u: u["id"]):
        if u["deleted_at"] is None:
            active.setdefault(fold(u["email"]), u)
    out = {}
    for k, e in probes.items():
        u = active.get(k)
        out[e] = "unknown" if u is None else ("pending" if u["password_hash"] is None else "registered")
    return out
