"""A small league and request log made up for the tests, written as Parquet.

Every row here is invented: names, tokens, bodies and ids exist only to make
each command kind reach its applied, repeated and rejected paths.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

T = dt.datetime
D = dt.date
TOKEN = {uid: f"{uid:02x}" * 32 for uid in range(1, 8)}
DIGEST = {uid: hashlib.sha256(bytes.fromhex(tok)).hexdigest() for uid, tok in TOKEN.items()}

ADDRESS = pa.struct(
    [
        ("id", pa.int64()),
        ("postcode", pa.string()),
        ("city", pa.string()),
        ("street", pa.string()),
        ("street_number", pa.string()),
        ("flat_number", pa.string()),
    ]
)
TS = pa.timestamp("us")
SCHEMAS = {
    "users": pa.schema(
        [("id", pa.int64()), ("email", pa.string()), ("password_hash", pa.string()), ("name", pa.string()),
         ("surname", pa.string()), ("role", pa.string()), ("phone", pa.string()), ("created_at", TS),
         ("deleted_at", TS), ("referee_id", pa.int64()), ("address", ADDRESS)]
    ),
    "licenses": pa.schema(
        [("id", pa.int64()), ("referee_id", pa.int64()), ("license_number", pa.string()),
         ("license_name_id", pa.int64()), ("issued_at", pa.date32()), ("expire_at", pa.date32())]
    ),
    "availability": pa.schema([("id", pa.int64()), ("referee_id", pa.int64()), ("available_date", pa.date32())]),
    "teams": pa.schema([("id", pa.int64()), ("name", pa.string()), ("city", pa.string())]),
    "venues": pa.schema([("id", pa.int64()), ("gym_name", pa.string()), ("address", ADDRESS)]),
    "matches": pa.schema(
        [("id", pa.int64()), ("match_start", TS), ("match_end", TS), ("level_of_match", pa.string()),
         ("venue_id", pa.int64()), ("home_team_id", pa.int64()), ("away_team_id", pa.int64()), ("status", pa.string()),
         ("home_team_points", pa.int32()), ("away_team_points", pa.int32())]
    ),
    "match_assignments": pa.schema(
        [("id", pa.int64()), ("referee_id", pa.int64()), ("match_id", pa.int64()), ("role", pa.int64()),
         ("assignment_status", pa.string())]
    ),
    "wages": pa.schema(
        [("id", pa.int64()), ("match_level", pa.string()), ("role_in_match", pa.int64()),
         ("fee", pa.decimal128(10, 2)), ("valid_from", pa.date32())]
    ),
    "payouts": pa.schema(
        [("id", pa.int64()), ("assignment_id", pa.int64()), ("wages_id", pa.int64()), ("amount", pa.decimal128(10, 2)),
         ("status", pa.string()), ("bank_transaction_id", pa.string()), ("paid_at", TS)]
    ),
    "reviews": pa.schema(
        [("id", pa.int64()), ("referee_id", pa.int64()), ("match_id", pa.int64()), ("rating", pa.int32()),
         ("created_at", TS), ("created_by", pa.int64())]
    ),
    "auth_tokens": pa.schema(
        [("id", pa.int64()), ("user_id", pa.int64()), ("token_hash", pa.string()), ("created_at", TS),
         ("expire_time", TS), ("last_used_at", TS)]
    ),
    "requests": pa.schema(
        [("request_id", pa.int64()), ("received_at", TS), ("method", pa.string()), ("path", pa.string()),
         ("token", pa.string()), ("body", pa.string())]
    ),
}


def _addr(i, pc="00-001", city="Lipno"):
    return {"id": i, "postcode": pc, "city": city, "street": "Polna", "street_number": "1", "flat_number": None}


def tables() -> dict[str, list[dict]]:
    t0 = T(2026, 6, 1)
    users = [
        dict(id=1, email="Admin@example.com", password_hash="h", name="Ala", surname="Admin", role="admin", phone=None,
             created_at=t0, deleted_at=None, referee_id=None, address=_addr(1)),
        dict(id=2, email="chief@example.com", password_hash="h", name="Bea", surname="Chief", role="referee",
             phone="1", created_at=t0, deleted_at=None, referee_id=100, address=_addr(2)),
        dict(id=3, email="ump@example.com", password_hash=None, name="Cyd", surname="Ump", role="referee", phone="2",
             created_at=t0, deleted_at=None, referee_id=101, address=None),
        dict(id=4, email="old@example.com", password_hash="h", name="Dan", surname="Old", role="referee", phone=None,
             created_at=t0, deleted_at=None, referee_id=102, address=_addr(3)),
        dict(id=5, email="fan@example.com", password_hash="h", name="Eve", surname="Fan", role="viewer", phone=None,
             created_at=t0, deleted_at=None, referee_id=None, address=None),
        dict(id=6, email="gone@example.com", password_hash="h", name="Fay", surname="Gone", role="viewer", phone=None,
             created_at=t0, deleted_at=T(2026, 5, 1), referee_id=None, address=None),
        dict(id=7, email="chief2@example.com", password_hash="h", name="Gus", surname="Two", role="referee",
             phone=None, created_at=t0, deleted_at=None, referee_id=103, address=None),
    ]
    licenses = [
        dict(id=1, referee_id=100, license_number="L-1", license_name_id=1, issued_at=D(2026, 1, 1), expire_at=D(2027, 1, 1)),
        dict(id=2, referee_id=101, license_number="L-2", license_name_id=2, issued_at=D(2025, 6, 5), expire_at=D(2026, 6, 5)),
        dict(id=3, referee_id=102, license_number="L-3", license_name_id=3, issued_at=D(2024, 1, 1), expire_at=D(2025, 1, 1)),
        dict(id=4, referee_id=103, license_number="L-4", license_name_id=1, issued_at=D(2026, 1, 1), expire_at=D(2027, 1, 1)),
    ]
    availability = [dict(id=1, referee_id=100, available_date=D(2026, 6, 20))]
    teams = [dict(id=1, name="Orły", city="Lipno"), dict(id=2, name="Sokoły ", city="lipno"), dict(id=3, name="Orły", city="Płock")]
    venues = [dict(id=1, gym_name="Hala A", address=_addr(10)), dict(id=2, gym_name="hala a", address=_addr(11))]
    def mk(i, s, e, st, lvl="fiba"):
        return dict(
            id=i, match_start=s, match_end=e, level_of_match=lvl, venue_id=1, home_team_id=1, away_team_id=2,
            status=st, home_team_points=None, away_team_points=None,
        )

    matches = [
        mk(1, T(2026, 6, 3, 18), T(2026, 6, 3, 20), "scheduled"),
        mk(2, T(2026, 6, 20, 18), T(2026, 6, 20, 20), "scheduled"),
        mk(3, T(2026, 5, 20, 18), T(2026, 5, 20, 20), "completed"),
        mk(4, T(2026, 6, 2, 18), T(2026, 6, 2, 20), "cancelled"),
        mk(5, T(2026, 6, 4, 18), T(2026, 6, 4, 20), "scheduled", "plk"),
    ]
    assignments = [
        dict(id=1, referee_id=100, match_id=1, role=1, assignment_status="accepted"),
        dict(id=2, referee_id=101, match_id=1, role=2, assignment_status="accepted"),
        dict(id=3, referee_id=102, match_id=1, role=2, assignment_status="pending"),
        dict(id=4, referee_id=100, match_id=2, role=2, assignment_status="pending"),
        dict(id=5, referee_id=101, match_id=3, role=1, assignment_status="accepted"),
        dict(id=6, referee_id=100, match_id=4, role=1, assignment_status="accepted"),
        dict(id=7, referee_id=103, match_id=1, role=1, assignment_status="accepted"),
        dict(id=8, referee_id=100, match_id=5, role=1, assignment_status="accepted"),
    ]
    wages = [
        dict(id=1, match_level="fiba", role_in_match=1, fee=decimal.Decimal("150.00"), valid_from=D(2024, 10, 1)),
        dict(id=2, match_level="fiba", role_in_match=2, fee=decimal.Decimal("100.00"), valid_from=D(2024, 10, 1)),
        dict(id=3, match_level="fiba", role_in_match=1, fee=decimal.Decimal("160.00"), valid_from=D(2026, 6, 3)),
    ]
    payouts = [
        dict(id=1, assignment_id=5, wages_id=1, amount=decimal.Decimal("150.00"), status="sent", bank_transaction_id="TX1", paid_at=None),
        dict(id=2, assignment_id=6, wages_id=1, amount=decimal.Decimal("150.00"), status="pending", bank_transaction_id=None, paid_at=None),
    ]
    reviews = [dict(id=1, referee_id=101, match_id=3, rating=4, created_at=T(2026, 5, 21), created_by=5)]
    tokens = [
        dict(id=uid, user_id=uid, token_hash=DIGEST[uid], created_at=T(2026, 6, 1), expire_time=T(2026, 7, 1), last_used_at=None)
        for uid in range(1, 8)
    ]
    return dict(
        users=users, licenses=licenses, availability=availability, teams=teams, venues=venues, matches=matches,
        match_assignments=assignments, wages=wages, payouts=payouts, reviews=reviews, auth_tokens=tokens,
        requests=requests(),
    )


def requests() -> list[dict]:
    rows = []

    def add(uid, method, path, body, day=5, hour=12):
        rid = len(rows) + 1
        rows.append(
            dict(
                request_id=rid,
                received_at=T(2026, 6, day, hour, 0, rid % 60),
                method=method,
                path=path,
                token=TOKEN.get(uid) if uid else None,
                body=None if body is None else (body if isinstance(body, str) else json.dumps(body)),
            )
        )

    admin, chief, ump, old, fan, gone, chief2 = 1, 2, 3, 4, 5, 6, 7
    add(None, "POST", "/register/", {"email": "new@example.com", "name": "N", "surname": "U"})
    add(None, "POST", "/register/", {"email": "NEW@example.com  ", "name": "N", "surname": "U"})
    add(None, "POST", "/register/", {"email": "gone@example.com", "name": "F", "surname": "G"})
    add(None, "POST", "/register/", {"email": "bad-email", "name": "F", "surname": "G"})
    add(fan, "POST", "/user/profile", {"postcode": "11-111", "city": "Lipno", "street": "", "street_number": "2", "flat_number": ""})
    add(fan, "POST", "/user/profile", {"postcode": "22-222", "city": "Płock", "street": "Długa", "street_number": "3", "flat_number": "4"})
    add(fan, "POST", "/user/profile", {"postcode": "", "city": "X", "street": "", "street_number": "1", "flat_number": ""})
    add(chief, "POST", "/user/profile", {"postcode": "33-333", "city": "Lipno", "street": "Krótka", "street_number": "5", "flat_number": ""})
    add(fan, "POST", "/user/applyReferee", {"phone": "600", "postcode": "44-444", "city": "Toruń", "street_number": "9"})
    add(fan, "POST", "/user/applyReferee", {"phone": "601", "postcode": "44-445", "city": "Toruń", "street_number": "10"})
    add(admin, "POST", "/user/applyReferee", {"phone": "602", "postcode": "44-446", "city": "Toruń", "street_number": "11"})
    add(chief, "POST", "/referee/license", {"license_number": "L-9", "license_name": "plk", "accept": True})
    add(ump, "POST", "/referee/license", {"license_number": "L-9", "license_name": "plk", "accept": True})
    add(ump, "POST", "/referee/license", {"license_number": "L-1", "license_name": "fiba", "accept": True})
    add(ump, "POST", "/referee/license", {"license_number": "L-8", "license_name": "FIBA", "accept": True})
    add(ump, "POST", "/referee/license", {"license_number": "L-7", "license_name": "fiba", "accept": False})
    add(chief, "POST", "/referee/availability", {"date": "2026-06-20"})
    add(chief, "POST", "/referee/availability", {"date": "2026-06-21"})
    add(chief, "POST", "/referee/availability", {"date": "2026-06-21"})
    add(ump, "POST", "/referee/availability", {"date": "2026-06-22"})
    add(ump, "POST", "/referee/availability", {"date": "2026-06-22"}, day=6)
    add(chief, "DELETE", "/referee/availability", {"date": "2026-06-20"})
    add(chief, "DELETE", "/referee/availability", {"date": "2026-06-25"})
    add(admin, "POST", "/admin/teams", {"name": "ORŁY ", "city": "lipno"})
    add(admin, "POST", "/admin/teams", {"name": "Mewy", "city": "Hel"})
    add(admin, "POST", "/admin/teams", {"name": "mewy", "city": "HEL  "})
    add(chief, "POST", "/admin/teams", {"name": "Rysie", "city": "Hel"})
    add(admin, "POST", "/admin/venues", {"gym_name": "Hala B", "postcode": "55-555", "city": "Hel", "street": "", "street_number": "1", "flat_number": ""})
    add(admin, "POST", "/admin/venues", {"gym_name": "Hala C", "postcode": "5-5555", "city": "Hel", "street_number": "1"})
    add(admin, "POST", "/admin/wages", {"match_level": "plk", "match_role": "umpire", "fee": 99.999})
    add(admin, "POST", "/admin/wages", {"match_level": "plk", "match_role": "Umpire", "fee": 10})
    add(admin, "POST", "/admin/matches", {"home_team_name": "orły", "away_team_name": "Sokoły", "venue_name": "HALA A ",
                                          "match_level": "plk", "match_start": "2026-07-01T18:00:00+02:00", "match_end": "2026-07-01T20:00:00+02:00"})
    add(admin, "POST", "/admin/matches", {"home_team_name": "Nikt", "away_team_name": "Sokoły", "venue_name": "Hala A",
                                          "match_level": "plk", "match_start": "2026-07-01T18:00:00Z", "match_end": "2026-07-01T20:00:00Z"})
    add(admin, "POST", "/admin/match/reschedule", {"match_id": 2, "match_start": "2026-06-21T18:00:00Z", "match_end": "2026-06-21T20:00:00Z"})
    add(admin, "POST", "/admin/match/reschedule", {"match_id": 2, "match_start": "2026-06-21T18:00:00Z", "match_end": "2026-06-21T20:00:00Z"})
    add(admin, "POST", "/admin/match/reschedule", {"match_id": 2, "match_start": "2026-06-22T18:00:00Z", "match_end": "2026-06-22T20:00:00Z"})
    add(admin, "POST", "/admin/match/reschedule", {"match_id": 3, "match_start": "2026-06-22T18:00:00Z", "match_end": "2026-06-22T20:00:00Z"})
    add(admin, "POST", "/admin/match/assign", {"match_id": 2, "referee_id": 103, "role": "umpire"})
    add(admin, "POST", "/admin/match/assign", {"match_id": 2, "referee_id": 103, "role": "crew_chief"})
    add(admin, "POST", "/admin/match/assign", {"match_id": 2, "referee_id": 102, "role": "umpire"})
    add(admin, "POST", "/admin/match/assign", {"match_id": 99, "referee_id": 100, "role": "umpire"})
    add(admin, "POST", "/admin/match/assign", {"match_id": 2, "referee_id": 100, "role": "referee"})
    add(chief, "POST", "/referee/assignment/respond", {"match_id": 2, "accept": True})
    add(chief, "POST", "/referee/assignment/respond", {"match_id": 2, "accept": False})
    add(old, "POST", "/referee/assignment/respond", {"match_id": 1, "accept": True})
    add(chief, "POST", "/referee/assignment/cancel", {"match_id": 4})
    add(admin, "POST", "/admin/match/assignment/revoke", {"match_id": 4, "referee_id": 100})
    add(admin, "POST", "/admin/match/assignment/revoke", {"match_id": 1, "referee_id": 102})
    add(admin, "POST", "/admin/assignment/noshow", {"match_id": 1, "referee_id": 101})
    add(admin, "POST", "/admin/assignment/noshow", {"match_id": 1, "referee_id": 101})
    add(chief, "POST", "/referee/match/score", {"match_id": 1, "home_team_points": 80, "away_team_points": 70})
    add(chief2, "POST", "/referee/match/score", {"match_id": 1, "home_team_points": 1, "away_team_points": 2})
    add(ump, "POST", "/referee/match/score", {"match_id": 1, "home_team_points": 1, "away_team_points": 2})
    add(chief, "POST", "/referee/match/score", {"match_id": 2, "home_team_points": 1, "away_team_points": 2})
    add(chief, "POST", "/referee/match/score", {"match_id": 5, "home_team_points": 3, "away_team_points": 4})
    add(fan, "POST", "/user/rate", {"referee_id": 101, "match_id": 3, "rating": 5})
    add(fan, "POST", "/user/rate", {"referee_id": 101, "match_id": 3, "rating": 5})
    add(fan, "POST", "/user/rate", {"referee_id": 100, "match_id": 3, "rating": 5})
    add(fan, "POST", "/user/rate", {"referee_id": 101, "match_id": 2, "rating": 5})
    add(fan, "POST", "/user/rate", {"referee_id": 101, "match_id": 77, "rating": 6})
    add(admin, "POST", "/admin/payouts/sent", {"referee_ids": [100]})
    add(admin, "POST", "/admin/payouts/sent", {"referee_ids": [100, 101]})
    add(admin, "POST", "/admin/payouts/sent", {"all": True})
    add(admin, "POST", "/admin/payouts/confirm", {"confirmations": [
        {"payout_id": 1, "bank_transaction_id": "TX9", "status": "FAILED"},
        {"payout_id": 1, "bank_transaction_id": "TX8", "status": "failed"},
        {"payout_id": 2, "bank_transaction_id": "TX7", "status": "failed"},
        None,
    ]})
    add(admin, "POST", "/admin/payouts/confirm", {"confirmations": [{"payout_id": 2, "bank_transaction_id": "TX6", "status": "failed"}]})
    add(fan, "POST", "/user/logout", None)
    add(fan, "POST", "/user/logout", None)
    add(gone, "DELETE", "/user/", None)
    add(gone, "DELETE", "/user/", None)
    add(ump, "DELETE", "/user/", None)
    add(fan, "GET", "/admin/payouts/report", None)
    add(None, "GET", "/status", None)
    # A repeated delivery of the first score submission.
    rows.append(dict(next(r for r in rows if r["path"] == "/referee/match/score")))
    return rows


def write(folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="made-up-league-")
    for name, rows in tables().items():
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS[name]), os.path.join(folder, f"{name}.parquet"))
    return folder
