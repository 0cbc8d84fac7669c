"""Small source tables populated with edge-case values.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vaultloom import shop
from vaultloom.model import Source
from vaultloom.sources.extracts import get_extract_table_name

TIMESTAMP = pa.timestamp("us")
ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
}

# Load timestamps fall on, just before and just after the cutoffs used by the jobs.
LOAD_TIMESTAMPS = [
    datetime(2024, 12, 30, 2),
    datetime(2025, 3, 3),
    datetime(2025, 3, 3, 0, 0, 0, 1),
    datetime(2025, 5, 26, 2),
    datetime(2025, 6, 4, 23, 59, 59, 999_000),
    datetime(2025, 7, 29),
    datetime(2025, 9, 15, 2),
    datetime(2025, 11, 10, 2),
    datetime(2025, 12, 1),
    datetime(2025, 12, 8, 2),
    datetime(2026, 1, 5, 2),
]
DELAYS = [timedelta(minutes=10)] * 4 + [
    timedelta(hours=24),
    timedelta(days=20),
    timedelta(days=120),
]

EDGE_CASE_IDS = [
    None,
    None,
    "",
    " ",
    "a||b",
    "a",
    "b",
    "\\N",
    "\u00e9",
    "e\u0301",
    "\U0001f4e6",
    "\uff21",
]
CUSTOMER_IDS = [*EDGE_CASE_IDS, *(f"C{n}" for n in range(24)), *["C0"] * 12]
PRODUCT_IDS = [*EDGE_CASE_IDS, *(f"P{n}" for n in range(12)), *["P0"] * 8]
ORDER_IDS = [*EDGE_CASE_IDS, *(f"O{n}" for n in range(110)), *["O0"] * 40]
RETURN_IDS = [*EDGE_CASE_IDS, *(f"R{n}" for n in range(50)), *["R0"] * 20]
DAYS = [None, date(1970, 1, 1), date(2052, 1, 1), date(2024, 12, 5)]
DAYS += [date(2025, 3, 3), date(2025, 4, 2), date(2025, 4, 3)]
DAYS += [date(2025, 8, 20) + timedelta(days=6 * n) for n in range(13)]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    float("nan"),
    99999999.99,
    -3.5,
    0.001,
    0.002,
    12.5,
    12.5,
    12.5,
]
VALUES = {
    "customer_id": CUSTOMER_IDS,
    "product_id": PRODUCT_IDS,
    "order_id": ORDER_IDS,
    "return_id": RETURN_IDS,
    "customer_name": [None, "Testa Madeup", "Madeup, Testo", 'Line\nBreak "Madeup"'],
    "email": [None, "", " "],
    "join_date": [None, date(2024, 12, 31), date(2025, 9, 1), date(2025, 9, 1)],
    "product_name": [
        None,
        "",
        "Mug",
        "Mug",
        "Mug||Tea",
        "Mug|",
        "Mug\\",
        "long " * 600,
    ],
    "category": [None, "", "Tea", "Tea", "tea", "|Tea"],
    "price": AMOUNTS,
    "order_date": DAYS,
    "quantity": [None, 0, -2, 1, 1, 3, 2**31 - 1],
    "return_date": DAYS,
    "refund_amount": AMOUNTS,
    "reason": [None, "", "  ", "Broken", " broken ", "\tBroken", "ÉCHANGE", "x" * 5000],
}
LONG_CELL = '"' + 'x""' * 9000 + '"'
EDGE_CASE_DATES = [
    "2024-02-29",
    "",
    "2025-02-29",
    "2025-1-3",
    "0000-01-01",
    "0001-01-01",
    " 2025-01-31",
]
CSV_CELLS = {
    "string": [
        "K1",
        "K1",
        "K2",
        "K2",
        "K3",
        '"K1"',
        "",
        '""',
        " ",
        '"a,b"',
        '"say ""hi"""',
        "a\\",
        "é",
        LONG_CELL,
    ],
    "date": ["2025-01-31"] * 12 + EDGE_CASE_DATES,
    "int": ["3"] * 12
    + ["-0", "007", "", '"4"', "-2147483648", "2147483648", "+1", "1.0", "\u0663"],
    "double": ["2.5"] * 12 + ["-1", "", "1e3", ".5", "5.", "NaN", "99999999999"],
}
MALFORMED_LINES = [
    "",
    " ",
    '"open,1,2,3',
    'a"b,1,2,3',
    '"a"b,1,2,3',
    "too,few",
    ",,,,,,,,,,,",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    customers = _extracts(rng, shop.CUSTOMERS, 170)
    products = _extracts(rng, shop.PRODUCTS, 170)
    orders = _extracts(rng, shop.ORDERS, 420)
    returns = _extracts(rng, shop.RETURNS, 170)
    for row in customers[::2]:
        row["email"] = _generate_email(rng, row["customer_id"])
    for row in returns[::2]:
        order = rng.choice(orders)
        row.update(
            {name: order[name] for name in ("order_id", "customer_id", "product_id")}
        )
    extracts = zip(shop.SOURCES, (customers, products, orders, returns))
    return {
        **{
            get_extract_table_name(source): build_extract_table(source, rows)
            for source, rows in extracts
        },
        "extract_files": _generate_extract_files(rng),
        "privacy_requests": _build_privacy_requests(),
        "reference_dates": pa.table(
            {
                "ref_ts": [
                    datetime(2020, 1, 1),
                    LOAD_TIMESTAMPS[1],
                    LOAD_TIMESTAMPS[1],
                    datetime(2025, 10, 1),
                ],
                "occasion": ["a", None, "b", "c"],
            }
        ),
        "orders": pa.table(
            {"o_orderkey": [1, 2, 12], "o_totalprice": [1.5, None, float("nan")]}
        ),
        "part": pa.table({"p_partkey": [1, 23], "p_name": ["bolt", None]}),
        "supplier": pa.table({"s_suppkey": [-3, 3], "s_name": ["a", "b"]}),
        "lineitem": pa.table(
            {
                "l_orderkey": [1, 1, 1, 1, 12, 9],
                "l_partkey": [23, 23, None, 3, 3, 1],
                "l_suppkey": [3, 3, 3, None, 3, -3],
            }
        ),
    }


def write_tables(
    tables: dict[str, pa.Table], output_dir: Path, part_name: str = "part-0"
) -> str:
    """Write one Parquet part file to each table's directory."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, output_dir / f"{name}.parquet" / f"{part_name}.parquet")
    return str(output_dir)


def build_extract_table(source: Source, rows: list[dict]) -> pa.Table:
    business_fields = [(field.name, ARROW_TYPES[field.type]) for field in source.fields]
    schema = pa.schema(
        [
            ("row_id", pa.int64()),
            ("load_ts", TIMESTAMP),
            ("arrived_at", TIMESTAMP),
            *business_fields,
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def _extracts(rng: random.Random, source: Source, n_rows: int) -> list[dict]:
    """Generate extract rows, about a third of which duplicate an earlier row's business values.

    Some IDs appear only as foreign keys in other sources.
    """
    rows = []
    for row_id in rng.sample(range(10 * n_rows), n_rows):
        values = {name: rng.choice(VALUES[name]) for name in source.columns}
        if values[source.key[0]] in ("C23", "P11", "O109"):
            values[source.key[0]] = None
        if rows and rng.random() < 1 / 3:
            values = rng.choice(rows)
        load_ts = rng.choice(LOAD_TIMESTAMPS)
        rows.append(
            {
                **values,
                "row_id": row_id,
                "load_ts": load_ts,
                "arrived_at": load_ts + rng.choice(DELAYS),
            }
        )
    return rows


def _generate_email(rng: random.Random, customer_id: str | None) -> str:
    """Generate an email address that may be shared with the next customer, creating transitive matches."""
    address = f"box{CUSTOMER_IDS.index(customer_id) + rng.randrange(2)}@madeup.example"
    return rng.choice([address, address.upper(), f" {address}"])


def _generate_extract_files(rng: random.Random) -> pa.Table:
    files = [
        ("unrelated", "A,B\n1,2"),
        ("customer", None),
        ("salesOrder", ""),
        ("customer", "\ufeff"),
    ]
    files += [
        (source.record_source, _generate_csv_text(rng, source))
        for source in shop.SOURCES
        for _ in range(9)
    ]
    return pa.table(
        {
            "file_id": range(len(files)),
            "source_name": [name for name, _ in files],
            "load_ts": [rng.choice(LOAD_TIMESTAMPS[4:8]) for _ in files],
            "file_path": [f"shop/{name}.csv" for name, _ in files],
            "file_text": [text for _, text in files],
        }
    )


def _generate_csv_text(rng: random.Random, source: Source) -> str:
    columns = [
        (field.header, field.type) for field in source.fields if rng.random() < 0.9
    ]
    extra_columns = [
        ("LoyaltyTier", "string"),
        ("LoyaltyPoints", "int"),
        ("email", "string"),
    ]
    extra_columns += [(source.fields[0].header, "string")]
    columns += rng.sample(extra_columns, rng.randrange(3))
    rng.shuffle(columns)
    header = ",".join(name for name, _ in columns)
    lines = [
        ",".join(rng.choice(CSV_CELLS[dtype]) for _, dtype in columns)
        for _ in range(rng.choice([0, 2, 14, 14]))
    ]
    lines += rng.sample([*MALFORMED_LINES, header], min(len(lines), 2))
    rng.shuffle(lines)
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join([header, *lines])
        + rng.choice(["", line_ending])
    )


def _build_privacy_requests() -> pa.Table:
    requests = [
        ("C3", "delete"),
        ("C3", "nullify"),
        ("C17", "delete"),
        ("", "delete"),
        (None, "delete"),
    ]
    requests += [
        ("C23", "delete"),
        ("C0", "nullify"),
        ("C5", "nullify"),
        ("C6", "DELETE"),
        ("C7", None),
    ]
    requests += [("C0", "access"), ("nobody", "access")]
    rows = [
        {
            "request_id": request_id,
            "customer_id": customer_id,
            "requested_at": LOAD_TIMESTAMPS[request_id % len(LOAD_TIMESTAMPS)],
            "request_kind": kind,
        }
        for request_id, (customer_id, kind) in enumerate(requests)
    ]
    return pa.Table.from_pylist(rows + rows[:2])
