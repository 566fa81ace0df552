"""Input datasets for the tests. All names, numbers and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

SCHEMAS = {
    "daily_sales": {
        "sale_date": pa.string(),
        "date_block_num": pa.int32(),
        "shop_id": pa.int64(),
        "item_id": pa.int64(),
        "item_price": pa.float64(),
        "item_cnt_day": pa.float64(),
        "received_at": pa.timestamp("us"),
    },
    "forecast_pairs": {"id": pa.int64(), "shop_id": pa.int64(), "item_id": pa.int64()},
    "item_catalog": {
        "item_id": pa.int64(),
        "item_name": pa.string(),
        "item_category_id": pa.int64(),
    },
    "shops": {"shop_id": pa.int64(), "shop_name": pa.string()},
    "item_categories": {
        "item_category_id": pa.int64(),
        "item_category_name": pa.string(),
    },
    "sales_csv_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
}

HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all six input tables as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_line_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    """Convert file contents to `sales_csv_lines` rows. None marks a missing line."""
    lines = [
        (file_name, line_no, text)
        for file_name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
        if text is not None
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_minimal_tables() -> dict[str, list[tuple]]:
    """Build a dataset of twelve sales, small enough to compute expected results by hand."""
    sales = [
        ("05.11.2014", 22, 1, 10, 80.0, 4.0),
        ("06.11.2014", 22, 3, 12, 75.0, 2.0),
        ("03.08.2015", 31, 1, 10, 100.0, 15.0),
        ("20.08.2015", 31, 1, 10, 120.0, 10.0),
        ("04.08.2015", 31, 2, 11, 50.0, 1.0),
        ("10.09.2015", 32, 1, 11, 60.0, 2.0),
        ("11.09.2015", 32, 1, 11, 60.0, -3.0),
        ("12.09.2015", 32, 3, 11, -1.0, 5.0),
        ("01.10.2015", 33, 1, 10, 130.0, 3.0),
        ("01.10.2015", 33, 1, 10, 130.0, 3.0),
        ("02.10.2015", 33, 2, 12, 70.0, 0.0),
        ("15.10.2015", 33, 1, 11, 64.0, 7.0),
    ]
    ingest_delay = timedelta(days=1, hours=2)
    return {
        "daily_sales": [
            (*s, datetime.strptime(s[0], "%d.%m.%Y") + ingest_delay) for s in sales
        ],
        "forecast_pairs": [
            (0, 1, 10),
            (1, 1, 11),
            (2, 2, 11),
            (3, 2, 12),
            (4, 2, 13),
            (5, 4, 10),
        ],
        "item_catalog": [
            (10, 'Lamp, "large"', 100),
            (11, "Чайник", 100),
            (12, "Mug", 101),
        ],
        "shops": [(shop, f"Shop {shop}") for shop in (1, 2, 3, 4)],
        "item_categories": [(100, "Home"), (101, "Kitchen")],
    }


EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    '"',
    '""',
    '"quoted"',
    'a "b", c',
    "back\\slash\\",
    '\\"',
    " padded\t",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "#hash",
    "null",
    "item_id,item_name,item_category_id",
    "é Чайник \U0001f381",
    "﻿mark",
    "long " * 2000,
]

EDGE_CASE_DATES = [
    None,
    "",
    "3.8.2015",
    "2015-08-03",
    " 03.08.2015",
    "03.08.2015\n",
    "31.02.2015",
    "29.02.2012",
    "29.02.1900",
    "10.10.1582",
    "03.08.15",
    "00.08.2015",
    "01.13.2015",
    "01.01.0000",
    "003.08.2015",
    "٠٣.٠٨.٢٠١٥",
]

EXPORT_FILES = {
    "plain.csv": [
        HEADER,
        "03.08.2015,31,20,17,10.5,2.0",
        "03.08.2015,31,20,17,10.5,2.0",
        " 4.8.2015 , 31 ,+20,0017, 1e1 ,.5",
        ",,,,,",
        "x,-1,20,,-1,5.",
        "",
        "   ",
        "\t",
        HEADER,
        "# " + "a very long comment " * 3000,
        "03.08.2015,31,20,17,10.5",
        "03.08.2015,31,20,17,10,5,1",
        "03.08.2015,31,20,17.0,10.5,1",
        "03.08.2015,2147483648,20,17,10.5,1",
        "03.08.2015,31,9223372036854775808,17,10.5,1",
        "03.08.2015,31,9223372036854775807,17,10.5,1",
        "03.08.2015,31,20,17,NaN,1",
        "03.08.2015,31,20,17,inf,1",
        "03.08.2015,31,20,17,1e999,1",
        "03.08.2015,31,20,17,1d,1",
        "03.08.2015,31,20,17,0x10,1",
        "03.08.2015,31,20,17,\t5,1",
        "03.08.2015,31,20,١٧,5,1",
    ],
    "quoted.csv": [
        '"item_id"," date ","shop_id","item_cnt_day","item_price","date_block_num"',
        '"17","05.09.2015","20","1"," 12 ","32"',
        '"17","a ""b"", c","20","","12","32"',
        '17,"",20,3,12,32',
        '"17","' + 'x""' * 5000 + '","20","1","12","32"',
        '"17","05.09.2015","20","1","12,50","32"',
        '"17","05.09.2015","20","1","12","32',
        '"17","05.09.2015","20","1","12","3"2',
        '"17","05.09.2015","20","1","12",',
    ],
    "misnamed.csv": [
        HEADER.replace("item_cnt_day", "qty"),
        "03.08.2015,31,20,17,10.5,1",
        "",
    ],
    "upper_case.csv": [HEADER.upper(), "03.08.2015,31,20,17,10.5,1"],
    "column_twice.csv": [HEADER + ",date", "03.08.2015,31,20,17,10.5,1"],
    "header_only.csv": [HEADER],
    "no_first_line.csv": [None, HEADER, "03.08.2015,31,20,17,10.5,1"],
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a dataset of several thousand sales covering the edge cases the jobs must handle.

    Includes negative and 64-bit IDs, months outside the history range, a month with no sales (29),
    fractional counts, and skew from one duplicated row that makes up a third of the table.
    """
    rng = random.Random(7)
    shops = [-3, 0, 1, 20, 31, 32, 64, 2**40]
    items = [17, -5, 2**41, *range(100, 100 + len(EDGE_CASE_NAMES))]
    months = [-1, *range(0, 29), *range(30, 38), 31, 32, 33]

    def maybe_replace(
        value: object, edge_cases: list, probability: float = 0.04
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else value

    sales = []
    for _ in range(4000):
        month, shop, item = rng.choice(months), rng.choice(shops), rng.choice(items)
        if (shop + month) % 7 == 0 or (item + month // 3) % 4 == 0:
            continue
        day = datetime(2013 + month // 12, month % 12 + 1, rng.randint(1, 28))
        delay = timedelta(
            days=maybe_replace(1, [3, 4, 40, 400], 0.2), minutes=rng.randrange(1440)
        )
        sales.append(
            (
                maybe_replace(f"{day:%d.%m.%Y}", EDGE_CASE_DATES, 0.1),
                maybe_replace(month, [None], 0.01),
                maybe_replace(shop, [None], 0.01),
                maybe_replace(item, [None], 0.01),
                maybe_replace(rng.randint(1, 999) / 4, [None, NAN, 0.0, -0.0, -1.0]),
                maybe_replace(
                    1.0 + item % 3, [None, NAN, 0.0, -1.0, -9.0, 0.25, 2.5, 300.0], 0.15
                ),
                day + delay,
            )
        )
    sales += [("05.10.2015", 33, 20, 17, 3.5, 1.0, datetime(2015, 10, 6, 1))] * (
        len(sales) // 2
    )
    sales += [
        ("01.01.2013", 0, 1, 999, 5.0, 2.0, datetime(2013, 1, 2)),
        ("31.10.2015", 33, 1, 999, 5.0, 9.0, datetime(2015, 11, 1, 23, 59)),
        ("15.01.2015", 24, 77, 100, 5.0, NAN, datetime(2015, 10, 15)),
    ]

    forecast_shops = [-3, 1, 20, 32, 77, 555, 2**40]
    pairs = [
        (shop, item) for shop in forecast_shops for item in [*items[:14], 999, 4242]
    ]
    rng.shuffle(pairs)
    categories = [0, 1, 2, 1, None, 2, 99]
    return {
        "daily_sales": sales,
        "forecast_pairs": [(3 * n - 3, *pair) for n, pair in enumerate(pairs[:-5])],
        "item_catalog": [
            (
                item,
                EDGE_CASE_NAMES[n % len(EDGE_CASE_NAMES)],
                categories[n % len(categories)],
            )
            for n, item in enumerate(items[:-2])
        ],
        "shops": [(shop, None if shop == 1 else "Mall") for shop in [*shops[1:], 555]],
        "item_categories": [(0, "Other"), (1, None), (2, "Other")],
        "sales_csv_lines": to_csv_line_rows(EXPORT_FILES),
    }
