"""Small input tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_INT = 2**62 - 1
NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)

# Names that differ only in case, whitespace or Unicode normalization, and two that sort differently in UTF-8 and UTF-16.
GROUPS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    'it\'s "so"\\',
    "x" * 300,
]

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LINE_FIELDS = {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT}
TABLE_FIELDS = {
    "number_lines": _LINE_FIELDS,
    "triple_lines": _LINE_FIELDS,
    "numbers": {
        "num_id": _LONG,
        "series_id": _LONG,
        "grp": _TEXT,
        "val": _LONG,
        "ts": _TIME,
        "loaded_at": _TIME,
    },
    "splitters": {"splitter_id": _LONG, "cut": _LONG},
    "points": {
        "point_id": _LONG,
        "set_id": _LONG,
        "val": _LONG,
        "coords": pa.list_(_LONG),
    },
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    "matrix_cells": {"i": _LONG, "j": _LONG, "a": _LONG},
    "vector_entries": {"j": _LONG, "v": _LONG},
    "vector_batch": {"vec_name": _TEXT, "j": _LONG, "v": _LONG},
    "cell_changes": {
        "change_id": _LONG,
        "i": _LONG,
        "j": _LONG,
        "op": _TEXT,
        "a": _LONG,
        "changed_at": _TIME,
    },
    "row_targets": {"i": _LONG, "b": _LONG, "outcome": pa.int32()},
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file with the schema of the named table."""
    records = [dict(zip(TABLE_FIELDS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_FIELDS[table_name])), path
    )


def write(output_dir: Path, max_rows: int | None = None) -> str:
    """Write all tables to a directory, optionally limited to `max_rows` rows each, and return its path."""
    for table_name, rows in build_tables().items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows[:max_rows])
    return str(output_dir)


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "number_lines": _build_number_lines(rng),
        "triple_lines": _build_triple_lines(),
        "numbers": _build_numbers(rng),
        "splitters": list(
            enumerate([5, 5, 9, None, 0, -LARGE_INT, 2**63 - 1, -(2**63), 1000, None])
        ),
        "points": _build_points(rng),
        "embeddings": _build_embeddings(rng),
        "matrix_cells": _build_matrix_cells(rng),
        "vector_entries": [
            (1, 3),
            (1, 3),
            (0, 2**53 + 1),
            (2, 4),
            (2, -4),
            (None, 1),
            (3, None),
            (-7, 2),
            (99, 5),
        ]
        + [(60, LARGE_INT)] * 3
        + [(61, -LARGE_INT)] * 3,
        "vector_batch": [
            ("x", 1, 2),
            ("x", 1, 2),
            ("X", 1, -1),
            ("", 0, 7),
            (None, 0, 1),
            ("y", 2, 1),
            ("y", 2, -1),
        ],
        "cell_changes": _build_cell_changes(rng),
        "row_targets": [
            (0, 40, 1),
            (-3, -9, 0),
            (500, 7, 1),
            (50, None, None),
            (51, 3, 2),
        ]
        + [(i, rng.randint(-50, 50), rng.randint(0, 1)) for i in range(2, 25)],
    }


def _build_file_rows(**files: list[str]) -> list[tuple]:
    return [
        (name, 3 * index + 1, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _build_number_lines(rng: random.Random) -> list[tuple]:
    return _build_file_rows(
        spellings=["7", "+7", "007", "-0", "0", "+000", "0" * 5000 + "42", "-5"],
        junk=[
            "",
            " ",
            " 5",
            "5 ",
            "\t5",
            "1.5",
            "1.",
            "1e3",
            "5L",
            "+",
            "-",
            "--1",
            "1_0",
        ],
        invisible=["\x00", "5\u2028", "\ufeff5"],
        foreign=[
            "\u0661\u0662",
            "\uff19",
            str(2**63),
            str(-(2**63) - 1),
            "9" * 400,
            "3",
        ],
        wide=[str(LARGE_INT)] * 5 + [str(-LARGE_INT)] * 5 + ["1"],
        Wide=[str(LARGE_INT)] * 3,
        constant=["7"] * 150,
        falling=[str(-k) for k in range(60)],
        shuffled=[str(rng.randint(-40, 40)) for _ in range(150)],
    )


def _build_triple_lines() -> list[tuple]:
    return _build_file_rows(
        cells=[
            "0 0 2",
            "0 0 2",
            "0 1 +03",
            "1 1 0",
            "2 9 5",
            "3 0 1 extra tokens",
            "3 1 -1 ",
            "-0 2 1",
        ],
        wide=[
            f"4 5 {LARGE_INT}",
            f"4 6 {LARGE_INT}",
            "4 0 1",
            f"-1 5 {LARGE_INT}",
            f"-1 6 {-LARGE_INT}",
        ],
        entries=["-1 0 5", "-1 0 5", f"-1 1 {2**53 + 1}", "-1 40 1"],
        junk=[
            "",
            "1 2",
            "1  2 3",
            " 1 2 3",
            "1\t2\t3",
            "1 2 3\t4",
            "i j v",
            "-2 0 1",
            "90 -1 1",
            f"91 91 {2**63}",
        ],
    )


def _build_numbers(rng: random.Random) -> list[tuple]:
    def make_record(num_id: int) -> tuple:
        val = rng.choice(
            [
                None,
                0,
                0,
                1,
                5,
                9,
                10,
                rng.randint(-20, 20),
                rng.randint(-(10**12), 10**12),
            ]
        )
        ts = NOON + timedelta(minutes=rng.randrange(12 * 24 * 60))
        loaded_at = ts + timedelta(minutes=rng.choice([-30, 5, 70, 4000]))
        return (
            num_id,
            rng.choice([None, 1, 1, 1, 2, 3, num_id]),
            rng.choice(GROUPS),
            val,
            ts,
            loaded_at,
        )

    cutoff = NOON + timedelta(hours=2)
    microsecond = timedelta(microseconds=1)
    before_epoch = datetime(1970, 1, 1, tzinfo=UTC) - microsecond
    random_records = [make_record(num_id) for num_id in range(100, 500)]
    return [
        (1, 1, "a", 4, NOON, cutoff),
        (2, 1, "a", 6, NOON + timedelta(hours=1) - microsecond, cutoff + microsecond),
        (3, 7, "only nulls", None, NOON, NOON),
        (4, 8, "a", 3, None, NOON),
        (-(2**63), 8, "old", -3, before_epoch, before_epoch),
        *((10 + k, 9, "wide", LARGE_INT - k, NOON, NOON) for k in range(5)),
        *((20 + k, 9 + k % 2, "wide", k - LARGE_INT, NOON, NOON) for k in range(5)),
        *random_records,
        *random_records[::20],
        *[(2**63 - 1, 1, "a", 2, NOON, NOON)] * 200,
    ]


def _build_points(rng: random.Random) -> list[tuple]:
    # Coordinates are too large for doubles to distinguish neighbours, and lie on a coarse grid to produce many ties.
    def random_coords() -> list[int]:
        return [(2**63 - 9) * (-1) ** axis + rng.randint(0, 2) for axis in range(6)]

    duplicate_coords = random_coords()
    invalid_coords = [None, [], [1, 2, 3], list(range(7)), [1, 2, None, 4, 5, 6]]
    return [
        *(
            (
                k,
                rng.choice([None, 1, 1, 2, 3, k]),
                rng.choice([None, 0, 5, LARGE_INT, -LARGE_INT]),
                random_coords(),
            )
            for k in range(90)
        ),
        *((-k, 4, 1, duplicate_coords) for k in range(1, 40)),
        *((200 + k, 5, k, coords) for k, coords in enumerate(invalid_coords)),
    ]


def _build_embeddings(rng: random.Random) -> list[tuple]:
    valid = [[1000 + rng.random() for _ in range(64)] for _ in range(30)]
    invalid = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 65,
        *([0.0] * 63 + [x] for x in (None, float("nan"), float("-inf"))),
    ]
    return list(enumerate(valid + valid[:5] + invalid))


def _build_matrix_cells(rng: random.Random) -> list[tuple]:
    return [
        *[(0, 1, 2)] * 40,
        *(
            (rng.randrange(30), rng.choice([0, rng.randrange(30)]), rng.randint(-3, 9))
            for _ in range(150)
        ),
        *((k, k + 1, 1) for k in range(100, 160)),
        *[
            (None, 1, 1),
            (1, None, 1),
            (1, 1, None),
            (-3, -7, 4),
            (40, 41, 0),
            (42, 42, 5),
            (50, 60, 7),
            (50, 60, -7),
        ],
        *[(43, 44, LARGE_INT)] * 3,
        *[(43, 44, -LARGE_INT)] * 3,
    ]


def _build_cell_changes(rng: random.Random) -> list[tuple]:
    def make_change(change_id: int) -> tuple:
        op = rng.choice(["set", "set", "set", "delete", "delete", "SET", "set ", None])
        i = rng.choice([None, *range(6), 700])
        j = rng.choice([None, *range(4)])
        return (
            change_id,
            i,
            j,
            op,
            rng.choice([None, *range(-2, 6)]),
            NOON + timedelta(days=rng.randrange(3)),
        )

    changes = [(0, 0, 1, "set", 9, NOON), *map(make_change, range(1, 150))]
    return changes + changes[::10]
