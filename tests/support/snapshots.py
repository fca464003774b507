"""Build snapshot directories for tests. All data, including malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import permutations

import pyarrow.parquet as pq

from sparekeep import schemas
from sparekeep.settings import SALE_HEADERS
from tests.support.frames import arrow_table, sale_rows

TABLES = {
    "dim_part": schemas.DIM_PART,
    "fact_sales": schemas.FACT_SALES,
    "raw_parts": schemas.RAW_PARTS,
    "raw_sales": schemas.RAW_SALES,
    "csv_records": schemas.CSV_RECORDS,
    "deliveries": schemas.DELIVERIES,
    "stock_counts": schemas.STOCK_COUNTS,
    "service_orders": schemas.SERVICE_ORDERS,
    "lift_events": schemas.LIFT_EVENTS,
    "stockouts": schemas.STOCKOUTS,
}

EDGE_CASE_TEXTS = [
    *[
        "NA",
        "null",
        " ",
        " padded ",
        "a,b",
        '1/2"',
        '"quoted"',
        '""',
        '"',
        "#note",
        "a|b",
    ],
    *[
        "back\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "tab\t",
        "Óleo 🚗",
    ],
]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        " 2 ",
        "0",
        "-0",
        "007.50",
        "1.005",
        "-1.005",
        "0.004",
        "2." + "4" * 60,
    ],
    *["1,5", "1e3", "+1", ".5", "5.", "NaN", "2\n", "\t2", "٣"],
    *["9999999999.995", "1" * 45, "999999"],
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        " ",
        " 2026-01-05 ",
        "2026-03-08 02:30:00",
        "2026-01-05 24:00:00",
        "2026-02-30",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2026-1-5",
        "2026-01-05T10:00:00",
        "2026-01-05\n",
    ],
    *[
        "03/04/2026",
        "31/02/2026",
        "12/22/25 00:00:00",
        "13/01/26",
        "02/29/00",
        "__/__/____",
    ],
]
_EDGE_CASE_CODES = [
    "007",
    "7",
    "NA",
    "null",
    " K-1",
    "k-1",
    "K 1",
    "--",
    "000",
    "ÁB",
    "A",
    "B",
    "AA",
]
_LONG_CODE = "".join(map(str, range(1, 60)))
_NAMES = [
    None,
    "",
    " ",
    "Freios",
    "FREIOS",
    "Freios ",
    "Injeção",
    "INJEÇÃO",
    "Injecao",
    "Motor",
]
_STAGES = [
    None,
    "queued",
    "working",
    "working",
    "waiting",
    "waiting",
    "Waiting",
    "done",
]
_PART_COUNT = 160
_HOT_PART = 20
_HOT_ORDER = "hot"
_UNKNOWN_PART = 9_000_000_000


def write_snapshot(folder, **tables):
    """Write each table as Parquet with the given rows, leaving unspecified tables empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed=1):
    """Generate tables with nulls, ties, orphan keys and malformed text.

    The data is skewed, with a third of the rows on one hot key.
    """
    rng = random.Random(seed)
    parts = _make_parts(rng)
    sales = _make_sales(rng)
    raw_sales = _make_raw_sales(rng, parts, sales)
    return {
        "dim_part": parts,
        "fact_sales": sales,
        "raw_parts": _assign_ids_and_shuffle(rng, _make_raw_parts(rng, parts)),
        "raw_sales": _assign_ids_and_shuffle(rng, raw_sales),
        "csv_records": _assign_ids_and_shuffle(rng, _make_csv_records(rng, raw_sales)),
        "deliveries": _assign_ids_and_shuffle(
            rng, [_make_delivery(rng) for _ in range(400)]
        ),
        "stock_counts": _assign_ids_and_shuffle(
            rng, [_make_stock_count(rng) for _ in range(400)]
        ),
        "service_orders": _make_service_orders(rng),
        "lift_events": _make_lift_events(rng),
        "stockouts": _assign_ids_and_shuffle(
            rng, [_make_stockout(rng) for _ in range(200)]
        ),
    }


def _assign_ids_and_shuffle(rng, rows):
    """Assign increasing, non-contiguous IDs and return the rows in random order."""
    rows_with_ids = [
        (3 * index + rng.randrange(3), *row) for index, row in enumerate(rows)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _maybe_edge_case(rng, default, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_part_id(rng):
    return rng.choice([_HOT_PART, rng.randint(1, 12), rng.randint(1, _PART_COUNT + 5)])


def _random_date(rng):
    boundary_dates = [
        date(2024, 12, 30),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 12, 31),
    ]
    return _maybe_edge_case(
        rng,
        date(2023, 12, 20) + timedelta(days=rng.randrange(760)),
        boundary_dates,
        0.05,
    )


def _make_parts(rng):
    codes = [*_EDGE_CASE_CODES, _LONG_CODE]
    codes += [f"K-{i}" for i in range(_PART_COUNT - len(codes))]
    return [
        (
            part_id,
            code,
            _maybe_edge_case(
                rng, f"Filtro {part_id}", [*EDGE_CASE_TEXTS, "", "TWO  LINES"], 0.3
            ),
            "nets to zero" if part_id > _PART_COUNT - 2 else rng.choice(_NAMES),
            rng.choice(_NAMES),
            rng.choice([None, 0, 0.33, 5, 12.5, 400]),
            rng.choice([None, -1, 0, 1, 7, 7, 7, 30, 364, 365, 366, 2**31 - 1]),
            rng.choice([None, False, True, True]),
        )
        for part_id, code in enumerate(codes, 1)
    ]


def _make_sales(rng):
    def make_line(part_id, order_ref):
        quantity = rng.choice([1, 1, 1, 2, 3, 0.25, 0, -1, -4, 40])
        return (
            part_id,
            _random_date(rng),
            quantity,
            _maybe_edge_case(rng, 10, [0, -3, 0.5, 2.5, 40]),
            order_ref,
        )

    orders = [f"O{i}" for i in range(250)]
    lines = [
        make_line(
            _random_part_id(rng),
            _maybe_edge_case(
                rng, rng.choice(orders), [_HOT_ORDER] * 4 + [None, ""], 0.5
            ),
        )
        for _ in range(2500)
    ]
    lines = [line for line in lines if line[0] not in (_PART_COUNT - 1, _PART_COUNT)]
    lines += [
        (part_id, date(2024, 5, 5), 1, 10, _HOT_ORDER) for part_id in range(1, 150)
    ]
    lines += [
        (_PART_COUNT - offset, date(2025, 5, 5), 1 - 2 * offset, 10)
        for offset in (0, 1)
    ]
    lines += [(_UNKNOWN_PART, date(2025, 6, day), 100, 30) for day in (1, 2)]
    lines += [(3, date(2024, 2, 29), "9999999999.99", 1)] * 3
    lines += [(_HOT_PART, date(2025, 12, 20), 1, 10, None)] * 40
    return sale_rows(lines + rng.sample(lines, 60))


def _make_raw_parts(rng, parts):
    rows = [
        (code, *text_fields, str(cost or ""))
        for _, code, *text_fields, cost, _, _ in parts[:120]
    ]
    for _ in range(120):
        code = rng.choice(
            ["K-3", rng.choice([None, "", "K-5", "007"]), f"N-{rng.randrange(40)}"]
        )
        description = _maybe_edge_case(
            rng, "Filtro novo", [None, "", *EDGE_CASE_TEXTS], 0.7
        )
        cost = _maybe_edge_case(rng, "12.345", EDGE_CASE_NUMBERS, 0.4)
        rows.append((code, description, rng.choice(_NAMES), rng.choice(_NAMES), cost))
    return rng.sample(rows, len(rows)) + [(None,) * 5]


def _make_raw_sales(rng, parts, sales):
    codes_by_id = {part[0]: part[1] for part in parts}
    rows = [
        (codes_by_id.get(part_id), str(sale_date), str(quantity), str(price), order_ref)
        for _, part_id, sale_date, quantity, price, _, order_ref in sales
        if sale_date >= date(2025, 12, 15)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    rows += [(codes_by_id[_HOT_PART], "2025-12-20", "1.001", "10", "")] * 300
    unmatched_codes = [
        None,
        "",
        "N-3",
        "N-7",
        "k1",
        "K-1 ",
        "0007",
        "K-1X",
        "K",
        "ZZZZ",
        "**",
        "C",
    ]
    rows += [
        (
            _LONG_CODE[:offset] + inserted + _LONG_CODE[offset + num_deleted :],
            None,
            None,
            None,
            None,
        )
        for offset in (0, 3, 4, 50, 107, 108, 109)
        for inserted, num_deleted in (("X", 0), ("X", 1), ("", 1), ("XX", 2))
    ]
    for _ in range(600):
        sale_date = date(2025, 12, 15) + timedelta(days=rng.randrange(200))
        rows.append(
            (
                _maybe_edge_case(
                    rng, codes_by_id.get(_random_part_id(rng)), unmatched_codes
                ),
                _maybe_edge_case(rng, str(sale_date), EDGE_CASE_DATES),
                _maybe_edge_case(rng, rng.choice(["1", "3", "-2"]), EDGE_CASE_NUMBERS),
                _maybe_edge_case(rng, "10.50", EDGE_CASE_NUMBERS),
                _maybe_edge_case(
                    rng, f"O{rng.randrange(99)}", [None, "", *EDGE_CASE_TEXTS]
                ),
            )
        )
    rows += [("K-1", "2026-01-05", "999999", "999999", None), (None,) * 5]
    return rng.sample(rows, len(rows))


def _make_csv_records(rng, raw_sales):
    def format_field(text):
        text = text or ""
        must_quote = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    def make_file(columns, lines, *trailing_records):
        rows = [dict(zip(SALE_HEADERS, line)) for line in lines]
        header = rng.choice(["", "\ufeff"]) + ",".join(map(format_field, columns))
        body = [
            ",".join(format_field(row.get(name, "x")) for name in columns)
            for row in rows
        ]
        return [header, *body, *trailing_records]

    valid_lines = [
        ("K-1", "2026-07-01", "2", "1.255", text) for text in EDGE_CASE_TEXTS
    ]
    column_orders = rng.sample(list(permutations(SALE_HEADERS)), 6)
    files = [
        make_file(column_orders[0], raw_sales[:300]),
        make_file(
            ["OBS", *column_orders[1]],
            [*valid_lines, ("ZZZZ", "never", "?", "?", None)],
            "",
        ),
        make_file([*column_orders[2], "DATA"], valid_lines),
        make_file(column_orders[3], valid_lines, 'K-1,"cut o'),
        make_file(column_orders[4], valid_lines, "1,2,3,4,5,", 'K-1,"ab""'),
        make_file(SALE_HEADERS, valid_lines, "K-1,2026-07-01"),
        make_file(list(SALE_HEADERS)[:4], valid_lines),
        make_file(column_orders[5], []),
        ["", "K-1", "K-1,2"],
    ]
    return [
        (file_id, record) for file_id, records in enumerate(files) for record in records
    ]


def _make_delivery(rng):
    ordered_on = _random_date(rng)
    received_on = ordered_on + timedelta(days=rng.choice([-2, 0, 0, 1, 2, 7, 8, 30]))
    return (
        _maybe_edge_case(rng, _random_part_id(rng), [None, _UNKNOWN_PART]),
        _maybe_edge_case(
            rng, rng.choice(_NAMES[:-1]), [f"Rare {rng.randrange(20)}"], 0.05
        ),
        _maybe_edge_case(rng, ordered_on, [None]),
        _maybe_edge_case(rng, received_on, [None, date(2025, 11, 3)], 0.3),
        rng.choice([None, -5, 0, 0.5, 6, 24, 200]),
        rng.choice([None, 0.33, 7.77]),
    )


def _make_stock_count(rng):
    counted_on = _maybe_edge_case(
        rng, _random_date(rng), [None, date(2025, 11, 3)], 0.3
    )
    return (
        _maybe_edge_case(rng, _random_part_id(rng), [None]),
        counted_on,
        rng.choice([None, -1, 0, 2.5, 30, 900]),
    )


def _make_stockout(rng):
    start_date = _random_date(rng)
    end_date = start_date + timedelta(days=rng.choice([-3, 0, 14, 50, 400]))
    part_id = _maybe_edge_case(rng, _random_part_id(rng), [None, _UNKNOWN_PART])
    return (
        part_id,
        _maybe_edge_case(rng, start_date, [None]),
        _maybe_edge_case(rng, end_date, [None]),
    )


def _make_service_orders(rng):
    orders = [(f"O{i}", rng.choice([None, 1, 1, 2, 3, 4, 5])) for i in range(250)]
    duplicate_orders = [
        (order_ref, rng.choice([None, 1])) for order_ref, _ in orders[:60]
    ]
    return orders + duplicate_orders + [(_HOT_ORDER, 6)] * 150


def _make_lift_events(rng):
    def make_event():
        dst_transition = rng.choice([datetime(2025, 3, 9), datetime(2025, 11, 2)])
        offset = timedelta(
            seconds=1800 * rng.randint(-20, 70) + rng.choice([0, 0, 0.999999])
        )
        return (
            _maybe_edge_case(
                rng, f"O{rng.randrange(60)}", [_HOT_ORDER] * 8 + [None, ""], 0.4
            ),
            rng.choice([None, 1, 1, 1, 2]),
            rng.choice(_STAGES),
            _maybe_edge_case(rng, _random_part_id(rng), [None]),
            _maybe_edge_case(rng, dst_transition + offset, [None], 0.05),
        )

    events = _assign_ids_and_shuffle(rng, [make_event() for _ in range(400)])
    return events + rng.sample(events, 40) + events[:1] * 100
