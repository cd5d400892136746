"""Generate small versions of the standard tables with edge-case rows. All data, including malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ladderkey.sources.tables import SCHEMAS

Rows = list[tuple]

NAN, INF = math.nan, math.inf
HEADER = "ref,branch,value,remark"

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DIRTY_TEXT = [
    *(
        None,
        "",
        " \t",
        "N/A",
        "NaN",
        "-nan",
        "inf",
        "-Infinity",
        "1e999",
        "1,5",
        "\N{NO-BREAK SPACE}7",
        "1e",
        "--4",
    ),
    *(
        "-0",
        "0.0",
        "+7",
        "007",
        " 7 ",
        "7d",
        "7F",
        ".5",
        "5.",
        "1E1",
        "0.3",
        "0.30000000000000004",
        "-5.1",
        "100",
    ),
]
# Decoding the maximum code of the bucket from -5.1 to 0.7 slightly exceeds 0.7, and the next bucket is one ULP wide.
_BOUNDS = [-40.0, -5.1, 0.7, math.nextafter(0.7, 1), 7.0, 19.99, 100.0, 350.5, 900.0]
_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 1, 1),
    datetime(2023, 1, 1),
]


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    schema = pa.schema(
        [
            (column, _TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: dict[str, Rows]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int = 0) -> dict[str, Rows]:
    rng = random.Random(seed)
    buckets = _generate_key_buckets(rng)
    return {
        "amounts": _generate_amounts(rng),
        "amount_changes": _changes(rng),
        "accounts": [
            (account, rng.choice(["a", "A", "a ", None]), _random_value_text(rng))
            for account in range(-1, 14)
        ],
        "csv_lines": _generate_csv_lines(rng),
        "datasets": [
            (i, None, threshold)
            for i, threshold in enumerate([16, 2, 3, 8, 2, 4, 4, 4, 1, None, -5, 2])
        ],
        "dataset_values": _generate_dataset_values(rng),
        "issued_keys": [
            (1, "compat", datetime(2022, 1, 1)),
            (2, "compat", datetime(2022, 1, 1)),
            (3, "monotone", datetime(2024, 1, 1)),
            (4, "monotone", datetime(2024, 1, 1)),
            (5, "monotone", datetime(2023, 1, 1)),
            (-6, "monotone", datetime(2023, 6, 1)),
        ],
        "key_buckets": buckets,
        "coded_amounts": _generate_coded_amounts(rng, buckets),
        "disclosed_values": [
            (rng.randrange(1500), rng.choice([None, NAN, INF, *range(20)]))
            for _ in range(200)
        ],
        "range_requests": _generate_requests(rng),
        "events": [
            (i // 2, _random_timestamp(rng), None, None, _event_value(i), None)
            for i in range(700)
        ],
        "lineitem": [_generate_line_item(rng, i) for i in range(1500)],
    }


def _random_amount(rng: random.Random) -> float:
    selector = rng.random()
    if selector < 0.4:
        return 19.99 if selector < 1 / 3 else rng.choice(_BOUNDS)
    return round(
        rng.lognormvariate(3.5, 1.8) * rng.choice([1, 1, 1, 1, -0.3]),
        rng.choice([2, 6]),
    )


def _event_value(index: int) -> float | None:
    return index**1.5 - 99 if index % 7 else [None, NAN, INF, -0.0, 0.0][index % 5]


def _random_value_text(rng: random.Random) -> str | None:
    return rng.choice(_DIRTY_TEXT) if rng.random() < 0.1 else repr(_random_amount(rng))


def _random_account_id(rng: random.Random) -> int | None:
    return 0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, 17)])


def _random_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(microseconds=rng.randrange(900 * 86_400 * 10**6))
    return rng.choice(_TIMES) if rng.random() < 0.2 else datetime(2021, 11, 1) + offset


def _add_duplicates(rng: random.Random, rows: Rows) -> Rows:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _generate_amounts(rng: random.Random) -> Rows:
    categories = [
        "rent",
        "Rent",
        "",
        None,
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "cafe\N{COMBINING ACUTE ACCENT}",
    ]
    exported_at = datetime(2024, 7, 1)
    rows = [
        (
            i,
            _random_account_id(rng),
            rng.choice(categories),
            _random_value_text(rng),
            _random_timestamp(rng),
            exported_at,
            '"\n',
        )
        for i in range(2500)
    ]
    return _add_duplicates(rng, rows)


def _changes(rng: random.Random) -> Rows:
    operations = ["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", None]
    record_ids = [None, 2450, 2450, *range(2440, 2530)]
    rows = [
        (
            i,
            rng.choice(record_ids),
            rng.choice(operations),
            _random_value_text(rng),
            _random_timestamp(rng),
        )
        for i in range(300)
    ]
    return _add_duplicates(rng, rows)


def _generate_key_buckets(rng: random.Random) -> Rows:
    def build_buckets(
        key_id: int, bounds: list[float], code_ranges: list[tuple[float, float]]
    ) -> Rows:
        ranges = enumerate(zip(pairwise(bounds), code_ranges, strict=True), 1)
        return [
            (key_id, i, *values, rng.uniform(-1, 1), 2.5, rng.randint(2, 99), *codes)
            for i, (values, codes) in ranges
        ]

    def generate_ascending_ranges(
        num_bounds: int, low: float, high: float
    ) -> list[tuple[float, float]]:
        return list(pairwise(sorted(rng.uniform(low, high) for _ in range(num_bounds))))

    dense_bounds = sorted(
        {*_BOUNDS, *(round(rng.uniform(1, 800), 2) for _ in range(60))}
    )
    unordered_ranges = [
        (rng.randint(0, 25) * 10.1, rng.randint(0, 25) * 10.1) for _ in dense_bounds[1:]
    ]
    unordered_ranges[-3:] = [(400.0, 410.0), (500.0, 450.0), (600.0, 600.0)]
    return [
        *build_buckets(1, [0.0, 10.0, 20.0], [(5.0, 5.0), (5.0, 5.0)]),
        *build_buckets(2, dense_bounds, unordered_ranges),
        *build_buckets(
            3,
            _BOUNDS,
            list(pairwise([-900.0, -300.3, 1e-9, 2e-9, 3.0, 50.0, 77.7, 1e3, 1e4])),
        ),
        *build_buckets(
            4, dense_bounds, generate_ascending_ranges(len(dense_bounds), -1e3, 1e5)
        ),
        *build_buckets(5, [5.0, 19.99, 500.0], [(-5.1, 0.7), (0.7, 0.8)]),
        *build_buckets(-6, [1e8, 2e8], [(1.0, 2.0)]),
    ]


def _generate_coded_amounts(rng: random.Random, buckets: Rows) -> Rows:
    def random_code(key_id: int | None) -> float | None:
        *_, low, high = rng.choice(
            [bucket for bucket in buckets if bucket[0] == key_id] or buckets
        )
        boundary_codes = [
            high,
            high,
            math.nextafter(high, INF),
            math.nextafter(high, -INF),
            low,
        ]
        edge_case = rng.choice([None, NAN, INF, -INF, -0.0, 0.0, 1e12, 430.0])
        return rng.choice(
            [*boundary_codes, edge_case, *(rng.uniform(low, high) for _ in range(4))]
        )

    key_ids = [
        rng.choice([None, 99, 1, 2, 2, 3, 3, 3, 3, 4, 4, 5]) for _ in range(2000)
    ]
    return [
        (
            i,
            _random_account_id(rng),
            key_id,
            random_code(key_id),
            _random_timestamp(rng),
        )
        for i, key_id in enumerate(key_ids)
    ]


def _generate_requests(rng: random.Random) -> Rows:
    def random_bound() -> float | None:
        bound = rng.choice(_BOUNDS)
        edge_case = rng.choice([NAN, INF, -INF, 1e9, -0.0, 500.0])
        return rng.choice(
            [
                None,
                edge_case,
                bound,
                bound,
                math.nextafter(bound, INF),
                _random_amount(rng),
                _random_amount(rng),
            ]
        )

    rows = [
        (
            i,
            rng.choice([None, _random_account_id(rng)]),
            random_bound(),
            random_bound(),
            _TIMES[3],
        )
        for i in range(500)
    ]
    return _add_duplicates(rng, rows)


def _generate_csv_lines(rng: random.Random) -> Rows:
    def random_line(index: int) -> str:
        text = _random_value_text(rng) or ""
        return (
            f'r{index},b,"{text}",x'
            if "," in text or index % 7 == 0
            else f"r{index},b,{text},"
        )

    edge_cases = [
        "",
        "  ",
        "\t",
        HEADER,
        "short",
        ",,,",
        '"","",3',
        ' r , b ,4,"a, \\"b\\""',
        '"x,\\"y\\"",#,5',
        "#r,b,6",
    ]
    edge_cases += [
        "r,b,8" + "," * 30_000,
        'r,b,9,"' + "long, " * 5_000 + '"',
        "r,b,8",
        "r,b,8",
    ]
    data_lines = [random_line(i) for i in range(1200)]
    files = [
        [HEADER, *data_lines],
        [HEADER.upper(), *edge_cases],
        [HEADER.upper(), *edge_cases],
        [HEADER.upper(), *reversed(edge_cases)],
        [HEADER],
        [HEADER],
        [""],
        ["", HEADER, "r,b,1001"],
        [HEADER + ",more", "r,b,1002"],
        [HEADER.replace(",", ";"), "r,b,1003"],
        [HEADER.replace("k", "\N{KELVIN SIGN}"), "r,b,1004"],
        ["\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER, "r,b,1005"],
    ]
    return [
        (file_id, i, text)
        for file_id, lines in enumerate(files, -1)
        for i, text in enumerate(lines, 1)
    ]


def _generate_dataset_values(rng: random.Random) -> Rows:
    values_by_dataset = {
        0: [_random_value_text(rng) for _ in range(900)],
        1: [str(step / 10) for step in range(60)],
        2: [str(2**exponent) for exponent in range(50)],
        3: [str(4 * 10**18 + rng.randrange(10**6)) for _ in range(150)],
        4: ["-0.5", "0.5", "0.50"],
        5: ["4.5", "4.50", "inf"],
        6: ["N/A", None],
        11: [str(-rng.random() * 1e-9) for _ in range(40)],
        **{dataset_id: ["1", "2", "3"] for dataset_id in (8, 9, 10, 77, None)},
    }
    rows = [
        (dataset_id, text)
        for dataset_id, texts in values_by_dataset.items()
        for text in texts
    ]
    return _add_duplicates(rng, [(i, *row) for i, row in enumerate(rows)])


def _generate_line_item(rng: random.Random, index: int) -> tuple:
    quantity = rng.choice([None, NAN, INF, *range(1, 51)])
    discount = rng.choice([-0.0, None, *(percent / 100 for percent in range(11))])
    tax = rng.choice([0.08, None, NAN])
    return (
        index // 3,
        None,
        None,
        index % 2,
        quantity,
        rng.uniform(900, 1e5),
        discount,
        tax,
        None,
        None,
        None,
    )
