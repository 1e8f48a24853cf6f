"""Synthetic test data, including deliberately malformed CSV records."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.queries import ANCHOR, TARGET
from tillwise.sizing import create_small_dataframe
from tillwise.sources.exports import HEADER
from tillwise.sources.tables import SCHEMAS

_ID = pa.int64()
_TEXT = pa.utf8()
_TIME = pa.timestamp("us")
_PRICE = pa.decimal128(18, 2)
_LINE_FIELDS = {
    "line_no": _ID,
    "basket_id": _ID,
    "ts": _TIME,
    "item": _TEXT,
    "price": _PRICE,
}
_CART_LINES = pa.list_(pa.struct({"item": _TEXT, "price": _PRICE}))
COLUMNS = {
    "receipt_lines": _LINE_FIELDS,
    "line_feed": {"feed_no": _ID, **_LINE_FIELDS, "voided": pa.bool_()},
    "till_exports": {"record_no": _ID, "file_name": _TEXT, "raw_line": _TEXT},
    "open_carts": {"cart_id": _ID, "ts": _TIME, "cart_lines": _CART_LINES},
    "outside_scores": {
        "score_no": _ID,
        "scorer": _TEXT,
        "basket_id": _ID,
        "candidate": _TEXT,
        "prob": pa.float64(),
    },
    "addon_candidates": {"candidate": _TEXT, "list_pos": _ID},
    "attach_pairs": {"anchor_item": _TEXT, "target_item": _TEXT},
}

ADDON_ITEMS = [TARGET, "Crème Dip", 'O\'Dip, "hot"']
MAIN_ITEMS = [ANCHOR, "Baker`s Bun 0.5", "Chips with Ember Dip"]
EDGE_CASE_NAMES = [
    "",
    "hour",
    "intercept",
    "ember dip",
    "Ember Dip ",
    "Crème Dip",
    "🍫",
    "Ａ",
]
CANDIDATES = [ADDON_ITEMS[1], "Never Sold", ADDON_ITEMS[0], ADDON_ITEMS[2]]

# 02:30 on this date does not exist in the test session's time zone (DST gap).
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

VALID_RECORDS = {
    "7,2024-02-29 23:59:59,Tea,4.50": (
        7,
        datetime(2024, 2, 29, 23, 59, 59),
        "Tea",
        Decimal("4.5"),
    ),
    '"007","2024-03-10 02:30:00","a,""b""",-3': (
        7,
        DST_GAP_TIMESTAMP,
        'a,"b"',
        Decimal(-3),
    ),
    ",,,": (None, None, None, None),
    '"","","",""': (None, None, None, None),
    "8,, padded \\ 🍫 ,0.5": (8, None, " padded \\ 🍫 ", Decimal("0.5")),
    '9,,"""",': (9, None, '"', None),
    f"{'9' * 18},,x,{'9' * 16}.99": (10**18 - 1, None, "x", Decimal(f"{'9' * 16}.99")),
    '9,,"' + 'ab"",' * 5000 + '",1': (9, None, 'ab",' * 5000, Decimal(1)),
}
INVALID_RECORDS = {
    "shape": [
        " ",
        "1,,Tea",
        "1,,Tea,4,50",
        '1,,"Tea,4',
        '1,,12" Pie,4',
        '1,,"Tea" ,4',
        "1,,Tea,4\n",
    ],
    "basket_id": [
        " 1,,Tea,4",
        "-1,,Tea,4",
        "1.0,,Tea,4",
        "١,,Tea,x",
        f"{'1' * 19},,Tea,4",
    ],
    "ts": [
        "1,2023-02-29 10:00:00,Tea,4",
        "1,2024-01-01 24:00:00,Tea,4",
        "1,2024-01-01 23:59:60,Tea,4",
        "1,2024-1-1 10:00:00,Tea,4",
        "1,2024-01-01T10:00:00,Tea,4",
        "1,01.02.2024 10:00:00,Tea,free",
    ],
    "price": [
        "1,,Tea,4.",
        "1,,Tea,.5",
        "1,,Tea,4.505",
        "1,,Tea,+4",
        '1,,Tea,"4,5"',
        "1,,Tea,1e2",
    ],
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[name])), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def create_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def build_receipt_lines(
    baskets: dict[int, tuple], prices: dict[str, int]
) -> list[tuple]:
    """Build receipt lines from ``{basket_id: (timestamp, items)}``."""
    sales = (
        (basket_id, ts, item)
        for basket_id, (ts, items) in baskets.items()
        for item in items
    )
    return [
        (line_no, *line, Decimal(prices[line[2]]))
        for line_no, line in enumerate(sales, 1)
    ]


def examples(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build examples for one candidate, ``c``. Features not in ``schema`` default to 0 or empty."""
    indexed_rows = [(basket_id, *row) for basket_id, row in enumerate(rows)]
    df = create_small_dataframe(spark, indexed_rows, f"basket_id long, {schema}")
    defaults = {
        "candidates": "array('c')",
        "item_names": "CAST(array() AS array<string>)",
        "item_counts": "CAST(array() AS array<bigint>)",
        **dict.fromkeys("cart_size distinct_products total_value".split(), "0"),
        **dict.fromkeys("day_of_week hour is_weekend".split(), "0"),
    }
    missing_columns = {
        name: F.expr(value)
        for name, value in defaults.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns)


def generate_edge_case_tables(
    seed: int = 1, num_baskets: int = 260
) -> dict[str, list[tuple]]:
    """Generate all input tables in random row order, skewed so one key has about a third of the rows."""
    rng = random.Random(seed)

    def maybe_null(value, keep_prob=0.9):
        return value if rng.random() < keep_prob else None

    def random_timestamp():
        days = rng.choice([*range(12), *range(22, 30)])
        regular_ts = datetime(2024, 3, 1) + timedelta(days, hours=rng.randrange(3))
        return rng.choice([DST_GAP_TIMESTAMP, regular_ts])

    def random_price():
        return maybe_null(
            Decimal(rng.choice(["0", "-9.99", "4.5", "4.5", "4.51", "12", "12"]))
        )

    def random_items():
        main_index = rng.randrange(len(MAIN_ITEMS))
        addon = (
            ADDON_ITEMS[main_index] if rng.random() < 0.7 else rng.choice(ADDON_ITEMS)
        )
        items = [MAIN_ITEMS[main_index]] * rng.choice([0, 1, 1, 1, 2]) + [
            addon
        ] * rng.choice([0, 1, 1, 2])
        extras = [
            ANCHOR,
            *ADDON_ITEMS,
            *EDGE_CASE_NAMES,
            f"One-off {rng.randrange(40)}",
            None,
        ]
        return items + rng.sample(extras, rng.choice([0, 0, 1, 2]))

    def add_hot_key_rows(rows, make_row):
        return rows + [make_row() for _ in range(len(rows) // 2)]

    ids = rng.sample(
        [*range(-50, 50), *range(2**40, 2**40 + 10 * num_baskets)], num_baskets
    )
    sales = [
        (
            maybe_null(basket_id, 0.97),
            maybe_null(rng.choice([ts, ts, random_timestamp()]), 0.8),
            item,
            random_price(),
        )
        for basket_id, ts in ((basket_id, random_timestamp()) for basket_id in ids)
        for item in random_items() or [None]
    ]
    sales = add_hot_key_rows(
        sales,
        lambda: (
            ids[0],
            random_timestamp(),
            rng.choice(MAIN_ITEMS + ADDON_ITEMS[:2]),
            random_price(),
        ),
    )
    rng.shuffle(sales)
    lines = [(3 * i, *line) for i, line in enumerate(sales, 1)]

    def make_change_event(line_no):
        basket_fields = maybe_null(rng.choice([*ids, 7001, 7002])), maybe_null(
            random_timestamp()
        )
        return (
            line_no,
            *basket_fields,
            rng.choice([*ADDON_ITEMS, "New Dish", None]),
            random_price(),
            rng.random() < 0.3,
        )

    changes = [
        make_change_event(rng.randrange(1, 4 * len(lines))) for _ in range(num_baskets)
    ]
    changes += [
        (*line, True) for line in lines if line[1] in ids[1:20] or line[3] == "hour"
    ]
    changes += [(*line, False) for line in lines[:10]]
    feed = [
        (feed_no, *row)
        for feed_no, row in enumerate(
            add_hot_key_rows(changes, lambda: make_change_event(6))
        )
    ]

    def make_cart(cart_id):
        names = random_items() + ["Unseen"] * (cart_id % 2)
        cart_lines = [
            maybe_null({"item": item, "price": random_price()}) for item in names
        ]
        return cart_id, maybe_null(random_timestamp()), maybe_null(cart_lines)

    carts = [make_cart(cart_id) for cart_id in range(num_baskets // 3 + 1)]

    probs = [0.0, 0.25, 0.5, 0.5, 1.0, None, float("nan"), -0.1, 1.5]
    scores = [
        (
            scorer,
            rng.choice([*ids[:60], 999]),
            rng.choice([*CANDIDATES, ANCHOR]),
            sample_prob(),
        )
        for scorer, sample_prob in (
            ("coarse", lambda: rng.choice(probs)),
            ("fine", rng.random),
        )
        for _ in range(2 * num_baskets)
    ]
    scores += [("failing", ids[0], TARGET, None), ("flat", ids[0], "Never Sold", 0.5)]
    scores = [
        (score_no, *row)
        for score_no, row in enumerate(add_hot_key_rows(scores, lambda: scores[0]))
    ]

    def to_csv_record(line):
        name = "" if line[3] is None else '"' + line[3].replace('"', '""') + '"'
        fields = None if line[1] is None else abs(line[1]), line[2], name, line[4]
        return ",".join("" if field is None else str(field) for field in fields)

    exports = [("big.csv", text) for text in (HEADER, *map(to_csv_record, lines))]
    exports += [
        ("Big.csv", text) for text in (HEADER, "", None, *list(VALID_RECORDS)[:6] * 2)
    ]
    exports += [
        ("damaged.csv", text)
        for text in chain(*INVALID_RECORDS.values(), VALID_RECORDS)
    ]
    exports += [("header only.csv", HEADER)]

    tables = {
        "receipt_lines": lines,
        "line_feed": feed + feed[::7],
        "till_exports": [(record_no, *row) for record_no, row in enumerate(exports)],
        "open_carts": add_hot_key_rows(carts + carts[::5], lambda: carts[-1]),
        "outside_scores": scores + scores[::9],
        "addon_candidates": [(name, 10 * i - 15) for i, name in enumerate(CANDIDATES)],
        "attach_pairs": [
            (ANCHOR, TARGET),
            (ANCHOR, ANCHOR),
            (MAIN_ITEMS[1], ADDON_ITEMS[1]),
            (ANCHOR, "Never Sold"),
            ("Never Sold", TARGET),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
