"""Synthetic plant data covering the queries' edge cases.

Reading intervals fall exactly on, just below and just above each time threshold. The data is skewed:
one block has a third of the rows, many with the same timestamp. Values are multiples of 1/64, so
floating-point sums are exact in any order.
"""

import json
import math
from datetime import datetime, timedelta
from itertools import product
from random import Random

from panhouse.schemas import CURATED, MEASURES, VALUE_COLUMNS
from tests.rows import (
    DEFAULT_VALUES,
    curated_row,
    make_frame,
    make_object_lines,
    payload,
    make_reading,
    make_silver_row,
)

_TICK = timedelta(microseconds=1)
_MINUTE = timedelta(minutes=1)
_LONG_STEPS = [15 * _MINUTE, 30 * _MINUTE, 30 * _MINUTE + _TICK, 30 * _MINUTE - _TICK]
_STEPS = (
    [0 * _TICK, _MINUTE, 5 * _MINUTE, 10 * _MINUTE] * 16
    + _LONG_STEPS
    + [1500 * _MINUTE]
)
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -999.0, 0.0, -0.0]
_SHIFT_BOUNDARIES = [
    "05:59:59.999999",
    "06:00",
    "14:00",
    "14:00:00.000001",
    "14:01",
    "22:00",
    "00:00",
]
_FAR_FUTURE = datetime(2999, 1, 1)
_BLOCK_SIZES = {103: 450, 101: 250, 102: 250, 104: 250, 201: 250, 111: 40, 299: 1}


def _generate_block_series(rng: Random, block: int, num_rows: int) -> list[dict]:
    """Generate one block's batch-cycle readings. Blocks share intervals so outages can coincide."""
    rows = []
    timestamp = datetime(2026, 8, 30, 20)
    state = 0
    interval_rng = Random(0)
    measures = dict(DEFAULT_VALUES)
    frozen_until = dict.fromkeys(MEASURES, 0)
    for index in range(num_rows):
        timestamp += interval_rng.choice(_STEPS)
        state = (state + rng.choices([0, 1, 2, -1], [60, 36, 2, 2])[0]) % 8
        for name in MEASURES:
            if index >= frozen_until[name]:
                measures[name] = (
                    DEFAULT_VALUES[name] + (state + round(rng.gauss(0, 4))) / 64
                )
                frozen_until[name] = index + rng.choices([1, 4, 9], [90, 5, 5])[0]
        faults = {
            name: rng.choice(_EDGE_CASE_VALUES)
            for name in MEASURES
            if rng.random() < 0.08
        }
        state_code = state if rng.random() < 0.95 else rng.choice([None, -1, 99])
        rows.append(
            make_reading(
                0,
                timestamp,
                block,
                **measures | faults | {"estado_batelada": state_code},
            )
        )
    return rows


def _generate_raw_rows(rng: Random) -> list[dict]:
    rows = [
        row
        for block, size in _BLOCK_SIZES.items()
        for row in _generate_block_series(rng, block, size)
    ]
    rows += [row | {"timestamp_utc": rows[40]["timestamp_utc"]} for row in rows[:150]]
    rows += [dict(row) for row in rng.sample(rows, 30)]
    rows += [
        make_reading(0, datetime.fromisoformat(f"2026-09-01 {boundary}"), 202)
        for boundary in _SHIFT_BOUNDARIES
    ]
    rows += [
        make_reading(0, datetime(1969, 12, 31, 23, 50) + n * 7 * _MINUTE, 102)
        for n in range(6)
    ]
    rows += [
        make_reading(0, datetime(2026, 3, 8, 2, 30), 201, cozedor=1),
        make_reading(0, _FAR_FUTURE, 104),
    ]
    rows += [
        make_reading(0, block=101, fluxo=3),
        make_reading(0, block=105, **dict.fromkeys(VALUE_COLUMNS)),
    ]
    delays = [0, 0, 0, 0, 5, 6, 3000]
    rows.sort(key=lambda row: row["timestamp_utc"] + rng.choice(delays) * _MINUTE)
    return [row | {"id": (index - 2) ** 3 * 7} for index, row in enumerate(rows)]


def _generate_curated_rows(rng: Random, raw_rows: list[dict]) -> list[dict]:
    rows = [
        curated_row(3, turno="a"),
        curated_row(4, turno=""),
        curated_row(-3, cozedor=77),
    ]
    for row in raw_rows[3:400]:
        timestamp = row["timestamp_utc"]
        vessel = row["cozedor"] + 5 * (row["fluxo"] == 2)
        fields = {name: row[name] for name in ("fluxo", *VALUE_COLUMNS)}
        fields |= {
            "data": timestamp.date(),
            "hora": f"{timestamp:%H:%M:%S.%f}",
            "cozedor": vessel,
        }
        fields |= {"turno": "CABC"[(timestamp.hour + 2) // 8]}
        if rng.random() < 0.95:
            overrides = rng.choice([{}] * 9 + [{"brix": 1.0}])
            rows.append(curated_row(row["id"], **fields | overrides))
    return [row | {"id": curated_id} for curated_id, row in enumerate(rows, start=1)]


def _generate_frames(rng: Random, raw_rows: list[dict]) -> list[dict]:
    frames = []
    for row in raw_rows[:300]:
        valid_payload = payload(
            **{name: row[name] for name in VALUE_COLUMNS if row[name] is not None}
        )
        content = rng.choice(
            [valid_payload] * 30
            + [None, b"", valid_payload[:33], valid_payload + b"\0"]
        )
        frames.append(
            make_frame(
                row["id"], row["timestamp_utc"], row["db_number"], payload=content
            )
        )
    return frames + rng.sample(frames, 30) + frames[50:51] * 150


def _generate_export_lines() -> list[dict]:
    header = ";".join(CURATED.names)
    valid_line = (
        "1;2026-08-12;07:00:00;A;1;1;65.5;-0.75;88.25;50;12.5;30;3;85.5;10.25;1"
    )
    # Synthetic, deliberately malformed lines and file names.
    numbers = [
        "nan",
        "-NaN",
        "+Inf",
        "-infinity",
        " 1.5 ",
        "1,5",
        "1f",
        "0x1p3",
        ".5e1",
        '"2"',
        "",
    ]
    dates = [
        "2026-02-30",
        "2026-08-12 23:59:59",
        "2026-08-12 24:00:00",
        "12/08/2026",
        "",
        "2026",
    ]
    vessels = [" 7 ", "+7", "7.0", "2147483648", "-1", "", "x"]
    objects = {
        "curated/day=12/a_2026-08-12.csv": [
            header,
            valid_line,
            valid_line,
            "",
            None,
            header,
            valid_line[:30],
        ],
        "curated/again/a_2026-08-12.csv": [
            header,
            valid_line + ";extra",
            valid_line.replace(";1;1;", ";1;2;"),
        ],
        "curated/dia 1 (2026-08-09) ç😀.csv.csv": [
            '\N{BYTE ORDER MARK}" Data ";COZEDOR;brix;Brix;note',
            *(f'2026-08-09;1;{number};9;"a;""b"""' for number in numbers),
        ],
        "curated/2026-08-10/undated.csv": [
            "data;data_ref;cozedor",
            *(f"2026-01-01;{text};1" for text in dates),
            *(f";2026-08-10;{vessel}" for vessel in vessels),
        ],
        "curated/b_2026-13-45_2026-08-12.csv": [
            "cozedor;turno;data",
            "3; b ;2026-08-12",
            '3;"";',
        ],
        "curated/commas_2026-08-13.csv": [
            header.replace(";", ","),
            valid_line.replace(";", ","),
        ],
        "curated/blank_header.csv": ["", valid_line],
        "curated/header_only.csv": [header],
        "curated/empty.csv": [],
        "curated/folder/": [],
        "curated/loud.CSV": [header, valid_line],
        "elsewhere/a_2026-08-12.csv": [header, valid_line],
        "loose.csv": [header, valid_line],
    }
    return [
        row for key, lines in objects.items() for row in make_object_lines(key, *lines)
    ]


def _generate_silver_rows(rng: Random, raw_rows: list[dict]) -> list[dict]:
    days = [
        "2026-07-27",
        "2026-07-31",
        "2026-08-01",
        "2026-08-02",
        "2026-02-30",
        "1900-01-01",
    ]
    file_suffixes = [*days, "undated", "2026-08-01_resent_2026-08-05"]
    rows = []
    for suffix, vessel, _ in product(file_suffixes, (2, 11), range(12)):
        overrides = {
            "source_file": f"pans_{suffix}.parquet",
            "cozedor": vessel,
            "hora": rng.choice(["07:00:00", "12:00:00", None]),
            "turno": rng.choice(["A", "a", "B", None]),
            "brix": rng.choice([80.0, 81.5, 90.25] * 6 + _EDGE_CASE_VALUES),
            "id_raw": rng.choice(
                [None, 5, 6, 8, raw_rows[10]["id"], raw_rows[-1]["id"]]
            ),
        }
        null_fields = dict.fromkeys(
            rng.choice([(), (), (), ("dia",), ("data_ref", "ano", "mes")])
        )
        rows.append(
            make_silver_row(rng.choice([91, 92, 95]), **overrides | null_fields)
        )
    return rows + rows[::7]


def _generate_logs(rng: Random) -> list[dict]:
    messages = [
        "connecting",
        "connected",
        "loop failed",
        "row stored",
        "store failed",
    ] * 3
    messages += [
        "read failed DB101",
        "read failed DB",
        "read failed DB" + "9" * 19,
        "Connected",
    ]
    extras = [
        None,
        {"db": 101},
        {"db": "101"},
        {"db": 1.5},
        {"exception": 'a "b"\né'},
        [1],
        "db",
    ]
    timestamp = datetime(2026, 8, 31, 23, 50)
    rows = []
    for log_id in range(600):
        timestamp += rng.choice([0, 1, 10_000_000, 10_000_001, -1]) * _TICK
        entry = {
            "timestamp": timestamp.isoformat(),
            "level": "info",
            "message": rng.choice(messages),
        }
        text = json.dumps(entry | {"extra": rng.choice(extras)})
        # Synthetic, deliberately corrupted log lines.
        corrupted = [
            None,
            "",
            "plain",
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            f"{text},1",
        ]
        corrupted += [text.replace('"info"', "7"), text.replace("-08-31T", "-02-30T")]
        corrupted += [
            text.replace("T", " "),
            text.replace("conn", "\\u0063onn"),
            f" {text} ",
        ]
        line = text if rng.random() < 0.8 else rng.choice(corrupted)
        rows.append(
            {"log_id": log_id, "collector": rng.choice("aab"), "line_text": line}
        )
    return rows + rng.sample(rows, 40)


def _generate_lab_samples(rng: Random, raw_rows: list[dict]) -> list[dict]:
    offsets = [0 * _TICK, -_TICK, _MINUTE, 15 * _MINUTE, 15 * _MINUTE + _TICK]
    samples = []
    for sample_id, row in enumerate(rng.sample(raw_rows, 300)):
        read_at = row["timestamp_utc"]
        sample = {
            "sample_id": sample_id,
            "db_number": rng.choice([row["db_number"]] * 20 + [None, 999]),
            "sampled_at": rng.choice([read_at + rng.choice(offsets)] * 20 + [None]),
            "brix_lab": rng.choice(
                [88.0, 88.5, 89.75] * 8 + [885.0] + _EDGE_CASE_VALUES
            ),
            "pureza_lab": rng.choice([85.0, 86.0] * 4 + _EDGE_CASE_VALUES),
        }
        samples.append(sample)
    return samples


def _generate_sensor_limits(rng: Random) -> list[dict]:
    limits = []
    for block, state, sensor in product(
        (101, 102, 103, 104, 201), range(7), (*MEASURES, "Brix")
    ):
        baseline = DEFAULT_VALUES[sensor.lower()]
        low, high = (
            rng.choice([baseline + n / 64] * 6 + [None, math.nan, baseline])
            for n in (1, 5)
        )
        key = {"db_number": block, "estado_batelada": state, "sensor": sensor}
        limits.append(key | {"low_limit": low, "high_limit": high})
    return rng.sample(limits, 280)


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table in the dataset, keyed by table name."""
    rng = Random(seed)
    raw_rows = _generate_raw_rows(rng)
    pans = [
        (101, "first", 60.0),
        (102, "first", None),
        (103, "First", 0.0),
        (104, None, 45.0),
    ]
    pans += [(201, "second", 80.0), (150, "third", 50.0)]
    return {
        "pan_frames": _generate_frames(rng, raw_rows),
        "pan_raw": rng.sample(raw_rows, len(raw_rows)),
        "pan_curated": _generate_curated_rows(rng, raw_rows),
        "export_lines": _generate_export_lines(),
        "pan_silver": _generate_silver_rows(rng, raw_rows),
        "collector_logs": _generate_logs(rng),
        "lab_samples": _generate_lab_samples(rng, raw_rows),
        "poll_blocks": [
            {
                "db_number": block,
                "pan_name": f"pan {block}",
                "grade": grade,
                "volume_m3": volume,
            }
            for block, grade, volume in pans
        ],
        "sensor_limits": _generate_sensor_limits(rng),
    }
