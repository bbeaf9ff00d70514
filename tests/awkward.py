"""A small dataset of edge cases. All of the data, including the malformed lines, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import (
    DELIVERY_HEADER,
    PRODUCTION_HEADER,
    make_capture_tables,
    day,
    make_production_history,
    add_row_ids,
)

EDGE_CASE_SKUS = [
    "SKU_Rye",
    "sku_rye",
    " SKU_Rye",
    "SKU_Rye ",
    "SKU_A_SKU_B",
    "SKSKU_U_",
    'SKU_9"_Pie',
    "SKU_Loaf,_Sliced",
    "SKU_Crème",
    "SKU_Crème",
    "SKU_\U0001f950",
    "SKU_Ａ",
    "SKU_back\\slash",
    "#1",
    "SKU_" + "x" * 500,
]
STORES = [
    ("Store_10", 10),
    ("Store_9", 9),
    ("Store_100", 100),
    ("Store_11", 11),
    ("Store_idle", 2),
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%m/%d/%y",
    "%Y/%m/%d",
    "%m-%d-%Y",
    "%d-%b-%Y",
    "%d-%b-%y",
    "%b %d, %Y",
    "%B %d, %Y",
    "%Y%m%d",
    " %Y-%m-%d ",
    "%Y-%m-%dT23:59:59+14:00",
    "%m/%d/%Y 2:30 PM",
    "%d.%m.%Y",
    "%Y-%m",
]
EDGE_CASE_DATES = [
    "2/30/2025",
    "45400",
    "0000-01-01",
    "N/A",
    "",
    "﻿date",
    "1-OCT-25",
    "sept 3, 2025",
    "1500-03-01",
]
EDGE_CASE_QUANTITIES = [
    "5.0",
    " +7 ",
    "-3",
    "007",
    "2.5",
    "1,200",
    "5.",
    "1e3",
    "NULL",
    " ",
    "٣",
    "9" * 19,
    "8" * 11,
]
EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "\t",
    "Subtotal,,,12",
    "a;b;c;d;e",
    ",,,,",
    ",,,",
    PRODUCTION_HEADER,
    "x" * 5000,
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    production = _generate_production_rows(rng)
    skus = sorted({row[1] for row in production})
    deliveries = [
        (
            day(rng.randint(-8, 45)),
            rng.choice([*skus, "SKU_ghost"]),
            _choose_store(rng),
            rng.randint(-2, 9) * 60,
        )
        for _ in range(1500)
    ]
    deliveries += deliveries[:40] + [(day(0), "SKU_flat", "Store_9", 999)] * 3
    products = [
        (
            sku,
            rng.choice(["Bread", "Pastry", "Tart", None]),
            rng.choice([1000, 20, 0, None]),
            rate,
        )
        for sku in [*skus[2:], "SKU_never_made"]
        for rate in [rng.choice([0.02, None])]
    ]
    tables = make_capture_tables(_generate_drop_files(rng, skus))
    tables["drop_lines"].append((9999, 2, "2025-12-01,SKU_in_no_file,Bread,1,0"))
    tables |= {
        "production_metrics": add_row_ids(production),
        "store_deliveries": add_row_ids(deliveries),
    }
    tables |= {"products": products, "stores": STORES[:]}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_production_rows(rng: random.Random) -> list[tuple]:
    rows = [
        *make_production_history("SKU_too_short", [2] * 8 + [50]),
        *make_production_history("SKU_ten_points", [2] * 9 + [50]),
        *make_production_history("SKU_smallest_breach", [2] * 10 + [50]),
        *make_production_history("SKU_null_latest", [2] * 10 + [50, None]),
        *make_production_history("SKU_flat", [0.1] * 40),
        *make_production_history("SKU_also_flat", [0.7] * 40, category="Flat"),
        *make_production_history("SKU_equally_flat", [0.7] * 23, category="Flat"),
        *make_production_history("SKU_new_and_flat", [3, None], category="Flat"),
        *make_production_history("SKU_perfect", [0] * 40),
        *make_production_history("SKU_idle", [None] * 40),
        *make_production_history("SKU_idle_and_new", [None]),
        *make_production_history("SKU_one_rate", [None] * 11 + [4], category="Lonely"),
        *make_production_history(
            "SKU_spikes", [1, 1.2] * 16 + [90, 91, None, 30, 1, 9, 1.1, 3.3]
        ),
        *make_production_history(
            "SKU_shift", [2, 2.3, 1.7] * 10 + [5, 5.6, 4.9] * 3 + [5.2]
        ),
        *make_production_history("", [1, 2, 3]),
    ]
    for sku in EDGE_CASE_SKUS:
        for offset in rng.sample(range(-5, 40), rng.randint(1, 44)):
            produced = rng.choice(
                [1000, 850, 1150, 849, 1151, 400, 17, 23, 0, -40, 5_000_000_000]
            )
            defective = rng.choice([0, 0, 1, 3, 5, 14, 60, -2])
            category = rng.choice(["Bread"] * 6 + ["bread", "Tart, sweet"])
            rows.append((day(offset), sku, category, produced, defective))
    rng.shuffle(rows)
    return rows


def _generate_drop_files(rng: random.Random, skus: list[str]) -> list[tuple]:
    def sample_value(default: str, edge_cases: list[str]) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def generate_line(is_production: bool) -> str | None:
        if rng.random() < 0.06:
            return rng.choice(EDGE_CASE_LINES)
        log_date: date = day(
            rng.randint(36, 43) if rng.random() < 0.8 else rng.randint(-400, 36)
        )
        fields = [
            sample_value(log_date.strftime(rng.choice(DATE_FORMATS)), EDGE_CASE_DATES),
            rng.choice([*skus, "SKU_new"]),
        ]
        if is_production:
            defective = str(rng.choice([1, 1, 2, 3, 3, 400]))
            fields += [
                sample_value("Bread", ["n/a", "Tart, sweet"]),
                sample_value("1000", EDGE_CASE_QUANTITIES),
                defective,
            ]
        else:
            fields += [_choose_store(rng), sample_value("60", EDGE_CASE_QUANTITIES)]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    production_files = [
        [PRODUCTION_HEADER, *(generate_line(True) for _ in range(60))] for _ in range(8)
    ]
    delivery_files = [
        [DELIVERY_HEADER, *(generate_line(False) for _ in range(40))] for _ in range(4)
    ]
    contents = [
        *(("kitchen Production.csv", lines) for lines in production_files),
        *(
            (f"delivery.v2 #{i}.csv.csv", lines)
            for i, lines in enumerate(delivery_files)
        ),
        (
            "Copy of delivery.csv",
            [
                "another header",
                "",
                *delivery_files[0][1:20],
                None,
                *delivery_files[0][20:],
            ],
        ),
        ("delivery again.csv", delivery_files[0]),
        ("delivery reversed.csv", [DELIVERY_HEADER, *reversed(delivery_files[0][1:])]),
        (
            "production_and_delivery.csv",
            ["header", *(generate_line(i % 2 == 0) for i in range(30))],
        ),
        ("production_empty.csv", []),
        ("delivery_header_only.csv", [DELIVERY_HEADER]),
        ("production_folder.csv", None),
        *(
            (name, production_files[0])
            for name in [
                "PRODUCTION.csv",
                "production.CSV",
                "deliveries.csv",
                "old/production.csv",
            ]
        ),
    ]
    file_ids = rng.sample(range(1, 200), len(contents))
    arrival_times = [
        datetime(2025, 12, 13, 0, 0, 0, 999_999)
        + timedelta(hours=rng.randint(0, 8) * 12)
        for _ in file_ids
    ]
    return [
        (file_id, path, arrived_at, lines)
        for file_id, arrived_at, (path, lines) in zip(file_ids, arrival_times, contents)
    ]


def _choose_store(rng: random.Random) -> str:
    return rng.choice(
        [
            "Store_9",
            "Store_9",
            "Store_10",
            "Store_100",
            "Store_11",
            "store_9",
            "Store_closed",
        ]
    )
