"""Small telemetry tables made up almost entirely of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common. The
data is also skewed: one id and one run each account for about a third of the rows in their tables.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parse_utc

ACCENTED = ["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"]
IDS = ["hot"] * 7 + [None, "", " ", "a", "A", " a\t", "b", "c", "7", *ACCENTED, "new"]
VALUES = [None, 0, 1, -5, 2**31 - 1, -(2**31)]
SEGMENTS = [None, "", "retail", "Retail"]
PRODUCERS = [None, "gw-1", "gw-1", "GW-1"]
KINDS = [None, "reading", "alarm"]
MIDNIGHT = parse_utc("2025-03-04")
TIMES = [
    MIDNIGHT + timedelta(seconds=seconds)
    for seconds in (-3600, -2700, -1e-6, 0, 900.000001, 1800, 7200)
]

# Synthetic input lines, deliberately malformed.
EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "[1, 2]",
    '"text"',
    "plain text",
    '{"id": "a"',
    '{"id": "a"} {"id": "b"}',
    "{'id': 'a'}",
    '{"id": 7, "ID": "b", "value": null}',
    '{"id": "\\u00e9", "note": " \\"quoted\\"\\n", "trace": null}',
    '{"id": "a", "record_id": "1"}',
    '{"id": "a", "record_id": 9223372036854775808, "value": 1.5}',
    '{"id": "a", "value": 2147483648}',
    '{"id": "a", "value": 1.0}',
    '{"id": "a", "ts": "2025-02-30T00:00:00Z"}',
    '{"id": "a", "ts": 1741046400}',
    '{"id": "b", "ts": "2025-03-04T05:30:00.000001+05:30", "geo": {"lat": 1, "lon": "east"}}',
    '{"id": "b", "ts": "2025-03-04T00:00:00", "geo": [1], "flags": ["x", null]}',
    '{"id": "c", "flags": "x", "channel": "web", "score": "high", "dotted.name": true}',
    '{"id": "c", "score": 3, "dim_value": 1, "raw_line": 2, "": 3}',
]


def write_edge_case_tables(output_dir: Path, shaped_like: Path) -> None:
    """Write each table using its schema in ``shaped_like``, filling missing columns with nulls."""
    for name, rows in _generate_tables(random.Random(0)).items():
        schema = pq.read_schema(shaped_like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_rows(count: int, index_col: str = "", **choices: list) -> list[dict]:
        return [
            {index_col: index}
            | {name: rng.choice(values) for name, values in choices.items()}
            for index in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::5]

    non_null_ids = [key for key in IDS if key is not None]
    reading_choices = {"value": VALUES, "ts": [None, *TIMES]}
    payload_choices = {
        "value": [None, 1],
        "ts": [None, *TIMES[:2]],
        "status": [None, "active", "DELETED", " deleted"],
        "amount": [None, Decimal("-0.01")],
        "tags": [None, [], [None], ["x", "y"]],
        "address": [None, {}, {"city": "Zürich"}],
        "memo": [None, 'line\nbreak "quoted" \U0001f642'],
    }
    payloads = make_rows(5, **payload_choices)

    def add_payloads(rows: list[dict]) -> list[dict]:
        return [rng.choice(payloads) | row for row in rows]

    records = make_rows(
        90,
        "record_id",
        id=IDS,
        kind=KINDS,
        producer=PRODUCERS,
        arrived_at=TIMES[:-1],
        **reading_choices,
    )
    redelivered = [row | {"arrived_at": TIMES[-1], "value": 99} for row in records[::9]]
    lines = EDGE_CASE_LINES * 2 + [
        json.dumps(row)
        for row in make_rows(40, "record_id", id=IDS, value=VALUES, kind=KINDS)
    ]
    file_ids = [rng.randrange(6) for _ in lines]
    parent_ids = {
        "hot": "a",
        "a": "gone",
        "b": "c",
        "c": "b",
        "A": "A",
        "7": "b",
        None: "a",
    }
    entities = make_rows(
        24, id=[None, "", "hot", "a", "A", "b", "c", "7", "é"], **reading_choices
    )
    batch_log = make_rows(
        150,
        "position",
        run_id=[0, 0, 0, 1, 2, 3, 4, 99],
        started_at=TIMES,
        input_rows=[None, 0, 10, 1000],
        memory_pct=[None, float("nan"), 80.0, 80.5, 85.0, 90.0, 99.0, 100.0],
        table_version=[None, 1, 1, 2],
        cache_hit=[None, True, True, False],
        duration_ms=[None, 0, 400, 400, 2800],
        bytes_read=[None, 10**9],
        cpu_pct=[None, float("inf"), 45.0],
        failed=[False, False, True],
        error_text=[None, "lost"],
    )
    return {
        "stream_records": add_duplicates(records + redelivered),
        "entities": add_duplicates(
            [
                row
                | {
                    "parent_id": parent_ids.get(row["id"]),
                    "segment": rng.choice(SEGMENTS),
                }
                for row in entities
            ]
        ),
        "entity_changes": make_rows(
            30,
            "change_id",
            committed_at=TIMES[2:],
            id=non_null_ids,
            is_delete=[False, False, True],
            segment=SEGMENTS,
            **reading_choices,
        ),
        "feed_catalog": make_rows(
            12, producer=PRODUCERS, kind=KINDS, unit=[None, "V"], team=["ops"]
        ),
        "landing_lines": [
            {
                "file_id": file_id,
                "line_no": line_no,
                "arrived_at": TIMES[file_id],
                "raw_line": line,
            }
            for line_no, (file_id, line) in enumerate(zip(file_ids, lines), start=1)
        ],
        "landing_files": make_rows(
            8,
            "file_id",
            file_path=["f"],
            producer=PRODUCERS,
            size_bytes=[0, 9],
            modified_at=TIMES,
        )[1:],
        "source_rows": add_payloads(
            make_rows(
                80, "row_id", committed_at=TIMES, id=[*IDS, "a/b", "é" * 255, "x" * 256]
            )
        ),
        "replica_docs": add_payloads(
            [
                {"id": key, "processed_timestamp": rng.choice([None, *TIMES])}
                for key in ("", "a", "b", "c", "7", "hot", "orphan")
            ]
        ),
        "job_runs": [
            row | {"cache_mode": mode}
            for row, mode in zip(
                make_rows(
                    6,
                    "run_id",
                    workload=["w"],
                    trigger_seconds=[0, 1, 2],
                    launched_at=TIMES,
                ),
                ["cached", "uncached", "cached", "uncached", "Cached", "cached"],
            )
        ],
        "batch_log": add_duplicates(
            [
                row
                | {
                    "batch_no": row["position"] // 10,
                    "attempt": row["position"] % 10 + 1,
                }
                for row in batch_log
            ]
        ),
        "events": make_rows(
            30,
            event_id=[1, 2, 3],
            ts=[None, datetime(2024, 3, 31, 2, 30, 0, 1)],
            user_id=[None, 0, 0, 1, 2, 99],
            event_type=[None, "", 'a\n"b"'],
            value=[None, 0.1, float("nan"), float("-inf")],
        ),
        "customer": make_rows(
            4, "c_custkey", c_name=[None, "n"], c_nationkey=[None, 0, 9]
        ),
        "nation": make_rows(2, "n_nationkey", n_name=["PERU"]),
    }
