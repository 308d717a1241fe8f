"""Generate a small synthetic snapshot of the tables that covers their edge cases.

The data is skewed: one session holds over a third of the rows and spans hours, with points on and
around minute and hour boundaries. Timestamps, values, names and sizes appear in every format that
needs explicit handling.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_EPOCH = 1_709_510_400
SIGNAL_NAMES = [
    "vehicle_speed",
    "engine_rpm",
    "throttle_pos",
    "fuel_rate",
    "coolant_temp",
    "gear_state",
    "fault_code",
    "Vehicle_Speed",
    " engine_rpm\t",
    "température",
    "température",
    "ÉCLAIR",
    "éclair",
    'a,"b"\nc',
    "\U0001f527",
    "～",
    "sig_82409",
    "sig_108486",
    "",
    None,
]
EDGE_CASE_TIMES = [
    None,
    "",
    "NaN",
    "Infinity",
    "12.5",
    "1e9",
    "2e9",
    "1999999999.9999999",
    " 1709510460 ",
    "1709510460000E-3",
    "1709510460000",
    "2024-03-10 02:30:00",
    " 2024-03-04 00:00:01 ",
    "2024-02-30 00:00:00",
    "2024-3-4 00:00:00",
    "2024-03-04 23:59:60",
    "1999-01-01 00:00:00",
    "1e999",
    "+1709510461.",
    "1709510462\n",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    "ERR",
    "1,5",
    " 7 ",
    "65535",
    "6.5535e4",
    "-0.0",
    ".5",
    "1e999",
    "true",
    "1.0",
    "1",
]
EDGE_CASE_SIZES = [
    "12",
    "12.0",
    " 40 ",
    "+7",
    "1e2",
    "0",
    "-1",
    "NaN",
    "",
    None,
    "many",
    "1,000",
]


def write_edge_case_tables(output_dir: Path) -> Path:
    rng = random.Random(7)
    messages = _generate_messages(rng)
    paths = sorted({row[4] for row in messages})
    files = [
        (path, 300 + 7 * i, datetime(2024, 3, 2 + i % 12, 23), b"Obj\x01")
        for i, path in enumerate(paths)
    ]
    files += [
        ("empty.avro", 0, datetime(2024, 4, 1), b""),
        ("page.avro", 90, datetime(2024, 3, 3), b"<htm"),
        ("no-records.avro", 200, datetime(2024, 3, 3), b"Obj\x01"),
    ]
    catalog = _generate_catalog(rng, [row[0] for row in files])
    ledger = [
        *catalog[::3],
        *catalog[::9],
        (None, paths[1], "1", None, None, None),
        ("lost", None, "1", None, None, ""),
    ]
    string_type = pa.string()
    message_fields = [
        ("db_catalog_key", string_type),
        ("signal_name", string_type),
        ("event_time", string_type),
        ("value", string_type),
    ]
    catalog_fields = [
        (name, string_type)
        for name in ("id", "path", "size", "vehicle_id", "firmware", "note")
    ]
    timestamp_type = pa.timestamp("us")
    tables = {
        "messages": (messages, [*message_fields, ("path", string_type)]),
        "session_catalog": (catalog, catalog_fields),
        "ingest_ledger": (ledger, catalog_fields),
        "session_files": (
            files,
            [
                ("path", string_type),
                ("byte_count", pa.int64()),
                ("modified_at", timestamp_type),
                ("magic", pa.binary()),
            ],
        ),
        "lake_messages": (
            _lake(rng, messages),
            [
                *message_fields,
                ("hash_signal_name", pa.int32()),
                ("written_at", timestamp_type),
            ],
        ),
        "signal_map": (
            [
                ("1", "gear_state"),
                (" +1 ", "gear_state"),
                ("x", "a"),
                ("2", None),
                ("4294967296", "b"),
                ("3", ""),
            ],
            [("hash_signal_name", string_type), ("signal_name", string_type)],
        ),
    }
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def _generate_series(
    rng: random.Random, name: str | None, start: float, count: int
) -> list[tuple]:
    rows = []
    time = start
    reading = rng.choice([0, 100, 121])
    for _ in range(count):
        time += rng.choices(
            [10, 30, 30.001, 9.87, 60, 120, 120.001, 3600, 9000],
            [40, 12, 4, 20, 8, 3, 3, 1, 0.4],
        )[0]
        if rng.random() < 0.08:
            time = (
                -(-time // 3600) * 3600 - rng.choice([0, 0.001, 30])
                if time % 3600 > 3000
                else -(-time // 30) * 30
            )
        if rng.random() < (0.1 if name == "gear_state" else 0.7):
            reading = (
                rng.choice([119, 120, 121, 125.5, 130])
                if name == "vehicle_speed"
                else rng.randint(0, 40) / 10
            )
        value = (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.05
            else str(reading if rng.random() > 0.02 else 900)
        )
        rows.append(
            (
                name,
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.04 else f"{time:.3f}",
                value,
            )
        )
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    sessions = {
        "hot": [
            row
            for name in SIGNAL_NAMES[:7]
            for row in _generate_series(rng, name, START_EPOCH, 350)
        ]
    }
    sessions["hot"] += [
        ("steady", f"{START_EPOCH + 20 * i}", "0.1") for i in range(700)
    ]
    sessions["hot"] += [
        ("rare", f"{START_EPOCH + 2500 * i}", str(500 if i == 15 else i % 3))
        for i in range(20)
    ]
    for n in range(24):
        start = START_EPOCH + rng.randrange(3 * 86_400)
        names = SIGNAL_NAMES[:4] + rng.sample(SIGNAL_NAMES[4:], 4)
        sessions[f"s{n}"] = [
            row
            for name in names
            for row in _generate_series(rng, name, start, rng.randint(1, 30))
        ]
    for n in range(10, 16):
        sessions[f"s{n + 1}"] += sessions[f"s{n}"][: rng.choice([9, 12, 14])]
    sessions["copy"], sessions["Copy"] = sessions["s1"][::-1], list(sessions["s1"])
    sessions["cut"], sessions["doubled"] = (
        sessions["s1"][: len(sessions["s1"]) * 9 // 10],
        sessions["s2"] * 2,
    )
    sessions["untimed"] = [("gear_state", None, "G1")]
    rows = []
    for key, session_rows in sessions.items():
        for row in session_rows:
            logged_key = (
                rng.choice([None, key.upper(), "s3", ""])
                if rng.random() < 0.02
                else key
            )
            rows.append((logged_key, *row, f"{key}.avro"))
    duplicates = [row for row in rows if row[4] == "hot.avro" and rng.random() < 0.05]
    rows += (
        duplicates
        + [(*row[:3], "3", row[4]) for row in duplicates[::3]]
        + [duplicates[0]] * 300
    )
    rng.shuffle(rows)
    return rows


def _generate_catalog(rng: random.Random, paths: list[str]) -> list[tuple]:
    rows = [
        (
            path.removesuffix(".avro"),
            path,
            (
                rng.choice(EDGE_CASE_SIZES)
                if rng.random() < 0.4 and path != "hot.avro"
                else rng.choice(["50", "50", "130", "9"])
            ),
            rng.choice(["V1", "V1", "V2", "", None]),
            rng.choice(["4.1", "5.0", None]),
            rng.choice([None, "", ' a,"b"\r\nc\\ ']),
        )
        for path in paths
        if path not in ("s5.avro", "s6.avro", "no-records.avro")
    ]
    rows += rows[:3] + [(*row[:3], None, *row[4:]) for row in rows[4:8]]
    rows += [
        ("twin", "hot.avro", "50", "V2", "5.0", None),
        ("gone", "gone.avro", "99", "V1", "4.1", None),
    ]
    return [
        *rows,
        (None, "s7.avro", "1", None, None, None),
        ("s6", None, "1", None, None, None),
        (None,) * 6,
    ]


def _lake(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Generate lake rows for most sessions, with some rows missing or duplicated.

    Only two signal names are assigned to their correct hash partitions.
    """
    correct_partitions = {"vehicle_speed": -292408090, "": 377927480, None: None}
    rows = []
    for row in messages:
        if row[4] not in ("s8.avro", "s9.avro", "cut.avro"):
            partition = (
                correct_partitions.get(row[1], len(row[1] or ""))
                if rng.random() > 0.01
                else rng.choice([None, 1])
            )
            day = (
                10
                if row[4] == "hot.avro" and rng.random() < 0.5
                else 5 + len(row[4]) % 3
            )
            copies = rng.choices([0, 1, 2], [1, 98, 1])[0] if row[4] < "s2" else 1
            rows += [(*row[:4], partition, datetime(2024, 3, day, 2, 30))] * copies
    return rows
