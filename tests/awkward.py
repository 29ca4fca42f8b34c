"""A small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and boundary timestamps are common. One
vehicle produces over a third of the events, and some are near the pole or cross the date line.
"""

import json
import math
import random

from hailstat.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_SHARE_SETTING,
    SPLIT_ROWS_SETTING,
)
from tests.rows import T0, at, cost, delivery, event, loaded_cost, message, zone

# Force the large-table code paths: split and salt even tiny inputs, and disable broadcast joins.
LARGE_SCALE_SETTINGS = {
    HOT_SHARE_SETTING: "0",
    SPLIT_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "-1",
}

VEHICLES = ["veh_0000"] * 4 + [
    "veh_0001",
    "veh_0002",
    "VEH_0001",
    "veh_0001 ",
    "",
    "veh_é😀",
]
ZONES = ["airport"] * 3 + ["downtown", "downtown", "Airport", "", "￿", "😀", None]
STATUSES = ["idle"] * 9 + ["on_trip"] * 6 + ["enroute", "IDLE", None]
AMOUNTS = [0.0, 0.1, 0.2, 0.3, 1.005, 2.675, -0.005, -0.004, -7.05, 12.5, 1234.5, None]
NOT_FINITE = [math.nan, math.inf, -math.inf]
DAYS = [0, 1, 2, 3, 3, 4, 5, 7, 8, 12, -1, None]
VALID_COORDINATES = [(31.24, -41.62)] * 5 + [
    (89.995, 10.0),
    (-16.5, 179.996),
    (-16.5, -179.999),
]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (91.0, 5.0),
    (5.0, 181.0),
    (None, 5.0),
    (5.0, None),
    (math.nan, 5.0),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "modem ready",
    "17",
    "null",
    "[]",
    '[{"vehicle_id": "veh_0001"}]',
    '{"vehicle_id": "veh_0001", "fare": "1.5", "timest',
    '{"vehicle_id": "veh_0001"} and more',
    '{"vehicle_id": "veh_0001"},{"vehicle_id": "veh_0002"}',
    "{'vehicle_id': 'veh_0001'}",
    "{}",
    '{"Vehicle_Id": "veh_0001", "device": {"vehicle_id": "veh_0002"}}',
]
EDGE_CASE_FIELDS = [
    {"fare": "1.5"},
    {"fuel_cost": "1.5"},
    {"speed": "NaN"},
    {"maintenance_cost": 3},
    {"timestamp": "2025-03-03T00:00:00Z"},
    {"sim_day": 3.0},
    {"sim_day": "3"},
    {"sim_day": 2**40},
    {"service_flag": "no"},
    {"vehicle_id": None},
    {"vehicle_id": 42},
    {"lat": [1.0], "distance_covered": {"km": 3}},
    {"note": 'reçu "4" ]}' * 400},
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    null_event = dict.fromkeys(event(0)) | {"vehicle_id": "veh_blank"}
    archive = _with_duplicates(rng, [_generate_archived_event(rng) for _ in range(700)])
    archive += [
        null_event,
        null_event | {"timestamp": float(T0)},
        null_event | {"sim_day": 3},
    ]
    ids = rng.sample(range(10_000), len(archive))
    messages = _generate_telemetry_messages(rng, archive)
    return {
        "raw_telemetry": [{"id": row_id} | row for row_id, row in zip(ids, archive)],
        "telemetry_messages": messages,
        "daily_costs": _generate_loaded_costs(rng),
        "cost_messages": _generate_cost_messages(rng),
        "cost_drops": _generate_deliveries(rng),
        "consumer_commits": _generate_commits(rng, messages),
        "service_logs": _generate_log_lines(rng),
        "service_zones": [
            zone("airport"),
            zone("downtown", 31.243),
            zone("nowhere", -70.0, 20.0),
        ],
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 20)


def _generate_event(rng: random.Random, seconds: float | None) -> dict:
    lat, lon = rng.choice(VALID_COORDINATES)
    return event(
        seconds,
        rng.choice(STATUSES),
        trip_id=rng.choice(
            [None, "", *(f"t{(seconds or 0) // 1500}-{n}" for n in range(6))]
        ),
        driver_id=rng.choice(
            ["drv_0001", "drv_0002", "drv_12", "drv_0003\n", "drv_٠٠٠٤", None]
        ),
        vehicle_id=rng.choice(VEHICLES),
        lat=lat + rng.randrange(5) / 1000,
        lon=lon + rng.randrange(5) / 1000,
        speed=rng.choice([0.0, 30.0, -1.0, None]),
        fare=rng.choice(AMOUNTS),
        zone=rng.choice(ZONES),
        sim_day=rng.choice(DAYS),
    )


def _generate_archived_event(rng: random.Random) -> dict:
    start = rng.choice([-600, 4800, 86_400 * 3 - 1800])
    row = _generate_event(
        rng, start + 30 * rng.randrange(120) + rng.choice([0, 0, 0, 0.25, 0.75])
    )
    if rng.random() < 0.1:
        row["lat"], row["lon"] = rng.choice(INVALID_COORDINATES)
    if rng.random() < 0.06:
        row[rng.choice(["timestamp", "fare", "speed"])] = rng.choice(
            [None, *NOT_FINITE]
        )
    return row


def _corrupt_record(rng: random.Random, record: dict) -> dict:
    if rng.random() < 0.15:
        return record | rng.choice(EDGE_CASE_FIELDS)
    dropped_key = rng.choice(list(record)) if rng.random() < 0.1 else None
    return {key: value for key, value in record.items() if key != dropped_key}


def _to_topic_messages(
    rng: random.Random, arrivals: list[tuple[float, object]]
) -> list[dict]:
    offsets = {0: 5_000_000_000, 1: 17, 2: 400}
    messages = []
    for arrival_time, payload in sorted(arrivals, key=lambda pair: pair[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += 1
        metadata = {"partition_id": partition, "msg_offset": offsets[partition]}
        messages.append(message(arrival_time, payload, **metadata))
    return messages


def _generate_telemetry_messages(rng: random.Random, archive: list[dict]) -> list[dict]:
    now, arrivals = 0.0, []
    for _ in range(600):
        now += rng.choice([0, 0, 0.125, 5, 10, 10, 30, 35, 35.125, 41, 60])
        delay = rng.choice([0, 0, 0, 5, 30, 60, 60.125, 900, -120])
        arrivals.append((now, _corrupt_record(rng, _generate_event(rng, now - delay))))
    times, payloads = zip(*arrivals)
    archived = [row for row in archive[:40] if _is_json_compliant(row)]
    extra_payloads = [*MALFORMED_PAYLOADS, *rng.choices(payloads, k=60), *archived]
    return _to_topic_messages(
        rng, arrivals + [(rng.choice(times), payload) for payload in extra_payloads]
    )


def _is_json_compliant(row: dict) -> bool:
    return all(
        math.isfinite(value) for value in row.values() if isinstance(value, float)
    )


def _generate_cost(rng: random.Random, amounts: list, days: list) -> dict:
    return cost(
        rng.choice(amounts),
        rng.choice([0.0] * 12 + amounts),
        vehicle_id=rng.choice([*VEHICLES, "veh_9999", None]),
        distance_covered=rng.choice(amounts),
        service_flag=rng.choice([False, False, True, None]),
        sim_day=rng.choice(days),
    )


def _generate_loaded_costs(rng: random.Random) -> list[dict]:
    records = [
        _generate_cost(rng, AMOUNTS + NOT_FINITE, [*DAYS, 13]) for _ in range(150)
    ]
    records.append(dict.fromkeys(cost()) | {"vehicle_id": "veh_blank", "sim_day": 3})
    return [
        loaded_cost(rng.randrange(4), **record)
        for record in _with_duplicates(rng, records)
    ]


def _generate_cost_messages(rng: random.Random) -> list[dict]:
    records = [
        _corrupt_record(rng, _generate_cost(rng, AMOUNTS, [2, 3, 6, 12, 12, None]))
        for _ in range(90)
    ]
    return _to_topic_messages(
        rng,
        [(rng.randrange(30), payload) for payload in [*records, *MALFORMED_PAYLOADS]],
    )


def _generate_deliveries(rng: random.Random) -> list[dict]:
    def generate_records() -> list[dict]:
        return [
            _corrupt_record(rng, _generate_cost(rng, AMOUNTS, DAYS))
            for _ in range(rng.randrange(1, 9))
        ]

    valid_names = [2, 3, 3, 9, 12, "costs_day_3.json", "costs_day_000000000012.json"]
    invalid_names = [
        "costs_day_.json",
        "costs_day_99.json.tmp",
        "costs_day_٣.json",
        "Costs_day_3.json",
    ]
    malformed_contents = [
        "",
        "[{}",
        '{"error": 1}',
        "[1]",
        "[{}, null]",
        "[[]]",
        "[{}] x",
        "null",
    ]
    files = [
        *((rng.choice(valid_names), generate_records()) for _ in range(30)),
        *((name, generate_records()) for name in invalid_names),
        *((50, content) for content in malformed_contents),
        (5, "[]"),
        (10, " [ ] "),
        (11, "[{}]"),
    ]
    return [
        delivery(rng.randrange(9), *file, rng.choice(["a", "A", "b"]))
        | {"drop_id": drop_id}
        for drop_id, file in enumerate(files)
    ]


def _generate_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    commits = []
    for commit_id in rng.sample(range(1000), 120):
        consumed_msg, other_msg = rng.choices(messages, k=2)
        commits.append(
            {
                "commit_id": commit_id,
                "consumer_group": rng.choice(["archive", "Archive"]),
                "partition_id": rng.choice([consumed_msg["partition_id"]] * 9 + [8]),
                "next_offset": consumed_msg["msg_offset"]
                + rng.choice([0, 0, 1, -1000]),
                "committed_at": rng.choice(
                    [consumed_msg["arrived_at"], other_msg["arrived_at"], at(-1)]
                ),
            }
        )
    return commits


def _generate_log_lines(rng: random.Random) -> list[dict]:
    lines = [text for text in MALFORMED_PAYLOADS if text is not None] + [
        "api | WARN slow",
        "|",
    ]
    for _ in range(200):
        body = {
            "ts": rng.choice(
                [T0 + rng.randrange(40) * 1.351] * 8 + [T0, str(T0), None]
            ),
            "level": rng.choice(["INFO"] * 6 + [None]),
            "stage": rng.choice(["ingest"] * 6 + ["unknown", None]),
            "message": rng.choice(
                ["stored"] * 6 + ["a | b", "ALERT[no_data]", "ALERT[x] ", None]
            ),
        }
        prefix = rng.choice(["speed-1   | "] * 6 + ["", " ", "|", " api|"])
        lines.append(prefix + json.dumps(_corrupt_record(rng, body)))
    return [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)]
