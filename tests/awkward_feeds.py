"""Edge-case feed generators covering nulls, duplicates, ties, bursts and boundary timestamps.

All text, personal data and malformed documents here are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.building import ABSENT, AS_OF, START_TIME, ago, event

SERVICES = ["shop", "shop", "shop", "Shop", "wiki", "büro", "", None]
USERS = ["ann", "ann", "Ann", "bob", "é", "𝒛", "￮", "", None, ABSENT]
ROLES = ["sales", "support", "obs_admin", "Sales", None]
LATENCIES = [
    1,
    500,
    501,
    1000,
    1500,
    2000,
    2001,
    3000,
    3001,
    5000,
    5001,
    0,
    -1,
    -7,
    12.5,
    -2.5,
]
EDGE_CASE_NUMBERS = [
    "2000.5",
    "17",
    "12ms",
    "1,204",
    "",
    True,
    None,
    ABSENT,
    "99999999999999999999",
]
STATUSES = [200] * 12 + [
    200.0,
    "200",
    201,
    302,
    400,
    401,
    403,
    429,
    499,
    500,
    599,
    600,
    -1,
]
QUERIES = [
    "red shoes",
    "Red  Shoes",
    "size 42",
    "size 7",
    "find \"a 1\" or 'b'",
    "unpaired \" and ' stay",
    "line\none\t\x0b two",
    "straße",
    "",
    "   ",
    "\t",
    "NULL_QUERY",
    "😀😀😀😀😀😀😀😀😀😀😀 long",
    "ssn 000-12-3456 pwd x",
    "part 9000-12-34567",
    "card 4111 1111 1111 1111",
    "paid 4111-1111-1111-1111",
    "a@b.test1@c.test and ._@d.test",
    "._@d.test",
    "kim@example.com\nTOKEN",
    "rotate API\nkey or api_key",
    "ſecret Key ١٢٣-٤٥-٦٧٨٩",
    40417,
    True,
    None,
    ABSENT,
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feeds = {
        "raw_events": _generate_events(rng),
        "usage_daily": _generate_usage(rng),
        "serving_hourly": _generate_serving_usage(rng),
        "metering": _generate_metering(rng),
        "pricing": _generate_pricing(rng),
        "slas": _generate_slas(rng),
        "sla_edits": _generate_sla_edits(rng),
        "rollup_archive": _generate_archived_metrics(rng),
        "freshness_log": _generate_snapshots(rng),
        "access_log": _generate_access_history(rng),
    }
    for rows in feeds.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return {
        **feeds,
        "check_results": _generate_check_results(rng),
        "query_log": [
            {
                "query_id": f"q{n}",
                "role_name": rng.choice(ROLES),
                "query_text": f"select {n}",
            }
            for n in range(40)
        ],
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in enumerate(QUERIES)
            if text is None or isinstance(text, str)
        ],
    }


def _moment(rng: random.Random) -> datetime:
    """Return a random time, usually within a microsecond of a period, tick or hour boundary."""
    boundaries = [
        AS_OF,
        START_TIME,
        datetime(2025, 11, 4),
        datetime(2025, 11, 5),
        datetime(2025, 11, 2, 6),
    ]
    boundaries += [ago(minutes=minutes) for minutes in (3, 5, 10, 15, 30, 60)]
    boundaries += [ago(days=days) for days in (1, 7, 8, 14, 21, 28, 30, 31, 92, 365)]
    draw = rng.random()
    if draw < 0.15:
        return START_TIME + timedelta(seconds=rng.uniform(-86_400, 43 * 86_400))
    timestamp = rng.choice(boundaries)
    if draw > 0.45:
        timestamp += timedelta(minutes=rng.choice([1, 2, 5]) * rng.randint(-14, 14))
    return timestamp + timedelta(microseconds=rng.choice([0, 0, -1, 1, 999_999]))


def _generate_events(rng: random.Random) -> list[dict]:
    def sample_number(typical_values: list) -> object:
        return rng.choice(typical_values if rng.random() < 0.9 else EDGE_CASE_NUMBERS)

    rows = []
    for _ in range(5000):
        event_time = _moment(rng)
        row = event(
            event_time,
            name=rng.choice(
                ["SEARCH_REQUEST"] * 15 + ["search_request", "RERANK", None]
            ),
            service=rng.choice([*SERVICES, ABSENT]),
            database=rng.choice(["retail", "care", None]),
            user=rng.choice(USERS),
            role=rng.choice(ROLES),
            query=rng.choice(QUERIES),
            latency=sample_number(LATENCIES + [rng.randint(1, 900) for _ in range(20)]),
            status=sample_number(STATUSES),
            limit=sample_number([0, 5, 10]),
            request_id=rng.choice([f"r{rng.randrange(50)}", ABSENT]),
            session=rng.choice([f"s{rng.randrange(300)}", "", None]),
            delay=timedelta(
                seconds=rng.choice([-5, 60, 180, 180.000001, 8100, 94_500, 259_200])
            ),
            extra={f"flag.{event_time:%j}": None} if rng.random() < 0.1 else None,
        )
        if rng.random() < 0.06:
            column = rng.choice(["record_json", "attributes_json", "value_json"])
            text = row[column]
            truncated = text[: rng.randrange(len(text))]
            row[column] = rng.choice(
                [None, truncated, f"[{text}]", '"dropped"', f"{text} x"]
            )
        rows.append(row)
    for minutes, burst_size in ((20, 50), (21, 51), (22, 101)):
        rows += [
            event(ago(minutes=minutes), user=f"burst{burst_size}", latency=4000)
        ] * burst_size
    return rows


def _random_credits(rng: random.Random) -> Decimal:
    nanocredits = rng.choice(
        [0, 500, 1500, 16_666_667, 10**9, -(10**8), rng.randrange(10**10)]
    )
    return Decimal(nanocredits).scaleb(-9)


def _random_service_name(rng: random.Random) -> str:
    return rng.choice(["shop", "Shop", "wiki", "", "idle"])


def _generate_usage(rng: random.Random) -> list[dict]:
    return [
        {
            "usage_date": _moment(rng),
            "service_name": _random_service_name(rng),
            "consumption_type": rng.choice(
                ["SERVING", "EMBED_TEXT_TOKENS", "BATCH", "serving"]
            ),
            "credits": _random_credits(rng),
            "tokens": rng.choice(["12", "2.5", "-2.5", "1,204", "", None, "9" * 20]),
        }
        for _ in range(300)
    ]


def _generate_serving_usage(rng: random.Random) -> list[dict]:
    return [
        {
            "start_time": start,
            "end_time": start + timedelta(hours=1),
            "service_name": _random_service_name(rng),
            "credits": rng.choice(
                [Decimal("0.00005"), Decimal("0.000016666"), _random_credits(rng)]
            ),
            "service_id": 1,
        }
        for start in (_moment(rng) for _ in range(200))
    ]


def _generate_metering(rng: random.Random) -> list[dict]:
    return [
        {
            "start_time": _moment(rng),
            "warehouse_name": rng.choice(["monitor_wh", "monitor_wh", "MONITOR_WH"]),
            "credits_used": rng.choice(
                [Decimal(10), Decimal(-10), Decimal(5), _random_credits(rng)]
            ),
        }
        for _ in range(400)
    ]


def _generate_pricing(rng: random.Random) -> list[dict]:
    dates = [
        None,
        date(2024, 1, 1),
        date(2025, 10, 8),
        date(2025, 10, 29),
        date(2025, 11, 4),
    ]
    return [
        {
            "service_type": rng.choice(
                ["SEARCH", "SEARCH", "WAREHOUSE_CREDIT_RATE", None]
            ),
            "credit_per_req": rng.choice([0.002, 0.0035, None]),
            "effective_from": rng.choice(dates),
            "effective_to": rng.choice(dates),
        }
        for _ in range(14)
    ]


def _random_sla_target(rng: random.Random) -> dict:
    return {
        "sla_metric": rng.choice(
            ["p95_latency_ms", "p99_latency_ms", "error_rate_pct", "P95"]
        ),
        "threshold_value": rng.choice([0.0, 50.0, 3000.0, None]),
        "severity": rng.choice(["info", "critical", "Critical", None]),
    }


def _generate_slas(rng: random.Random) -> list[dict]:
    return [
        {
            "service_name": rng.choice(SERVICES),
            **_random_sla_target(rng),
            "created_at": rng.choice([START_TIME, ago(days=400), None]),
            "updated_at": START_TIME,
        }
        for _ in range(30)
    ]


def _generate_sla_edits(rng: random.Random) -> list[dict]:
    return [
        {
            "edit_id": edit_id,
            "edited_at": ago(minutes=rng.choice([0, 1, 4, 5, 10, 11, 600])),
            "edit_kind": rng.choice(["SET"] * 5 + ["DELETE", "set"]),
            "service_name": _random_service_name(rng),
            **_random_sla_target(rng),
        }
        for edit_id in rng.sample(range(1000), 70)
    ]


def _generate_archived_metrics(rng: random.Random) -> list[dict]:
    dates = [
        date(2023, 11, 4),
        date(2023, 11, 5),
        date(2024, 11, 30),
        date(2024, 2, 29),
    ]
    dates += [date(2025, 2, 1), date(2025, 11, 3), date(2025, 11, 4), date(2022, 2, 1)]
    return [
        {
            "metric_date": rng.choice(dates),
            "service_name": rng.choice(SERVICES),
            "user_name": rng.choice(["ann", "bob", None]),
            "total_requests": rng.choice([0, 0, 3, 50]),
            "avg_latency_ms": rng.choice([12.25, 700.0, None]),
            "error_count": rng.randrange(3),
            "unique_queries": 1,
            "ingested_at": START_TIME,
        }
        for _ in range(80)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    return [
        {
            "check_timestamp": _moment(rng),
            "service_name": rng.choice(SERVICES),
            "target_lag": rng.choice(["1 hour", "2 hours", None]),
            "indexing_state": rng.choice(["ACTIVE"] * 4 + ["FAILED", "active", None]),
        }
        for _ in range(700)
    ]


def _generate_access_history(rng: random.Random) -> list[dict]:
    names = [
        "telemetry_db",
        "telemetry_db.a.b",
        "telemetry_db2",
        "telemetryXdb.a",
        "other",
        None,
    ]
    objects = [*({"object_name": name} for name in names), None]
    return [
        {
            "query_id": f"q{rng.randrange(50)}",
            "query_start_time": _moment(rng),
            "user_name": rng.choice(["ann", None]),
            "direct_objects_accessed": (
                rng.choices(objects, k=n % 4) if n % 10 else None
            ),
        }
        for n in range(120)
    ]


def _generate_check_results(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in range(60):
        started_at = min(_moment(rng), ago(minutes=2))
        for check_id in range(rng.choice([1, 3, 8, 16])):
            rows.append(
                {
                    "test_run_id": f"{run_id}-{check_id}",
                    "test_suite_run_id": f"run{run_id}",
                    "test_id": str(check_id),
                    "passed": rng.choice([True] * 5 + [False, None]),
                    "executed_at": started_at
                    + timedelta(seconds=check_id * rng.choice([0, 0.25, 30])),
                }
            )
    return rows
