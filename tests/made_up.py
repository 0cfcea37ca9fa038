"""Test data builders. All stores, products, sales and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schema import EXPORT_FIELDS, SALE_COLUMNS, TABLES

BOM = "\N{BYTE ORDER MARK}"
DRINK = "栄養補給ドリンク"
SNACK = "栄養補給菓子"
RICE_BALL = "おにぎり・おむすび"

# Twelve lines covering all seven nutrition categories, two Wednesdays at one store, a markdown
# (item-d), a price whose square overflows 32 bits (item-g), a category with half-width parentheses
# (item-i), a store without nutrition sales and a mean price that is a rounding tie (801 / 8).
TINY_EXPORT = """\
オフィス街1,R001,2003,01,01,3,1,08,05,10,1,2,item-a,011,120,2,240,maker-a,C01,おにぎり・おむすび
オフィス街1,R001,2003,01,01,3,1,08,05,10,1,2,item-b,028,200,3,600,maker-b,C02,栄養補給ドリンク
オフィス街1,R002,2003,01,08,3,,12,30,00,2,3,item-c,035,1000,1,1000,maker-b,C03,滋養強壮ドリンク（医薬部外品）
オフィス街1,R002,2003,01,08,3,,12,30,00,2,3,item-d,042,500,2,900,maker-a,C04,弁当
オフィス街1,R003,2003,01,04,6,,19,45,59,1,4,item-e,059,150,1,150,maker-b,C05,滋養強壮ドリンク（一般品）
ロードサイド1,R004,2003,02,11,2,1,07,00,00,1,3,item-f,066,100,4,400,maker-c,C06,ビネガードリンク
ロードサイド1,R005,2003,02,11,2,1,23,59,59,2,2,item-g,073,50000,1,50000,maker-d,C07,ギフト
駅前1,R006,2003,01,01,3,1,09,10,11,2,1,item-h,080,120,3,360,maker-a,C01,おにぎり・おむすび
駅前1,R006,2003,01,01,3,1,09,10,11,2,1,item-i,097,300,1,300,maker-b,C08,滋養強壮ドリンク(一般品)
住宅街1,R007,2003,01,05,7,1,15,20,00,2,4,item-j,103,100,5,500,maker-c,C09,栄養補給錠剤・錠菓
住宅街1,R007,2003,01,05,7,1,15,20,00,2,4,item-k,110,100,2,200,maker-c,C10,栄養補給菓子
住宅街1,R007,2003,01,05,7,1,15,20,00,2,4,item-l,127,101,1,101,maker-c,C11,その他栄養補給食品
""".splitlines()


def make_sale(sale_date: date = date(2024, 1, 10), **overrides: object) -> dict:
    """Build a default sale line for a date. Keyword arguments override or add columns."""
    defaults = {
        "location": "オフィス街1",
        "receipt_id": "000001",
        "year": sale_date.year,
        "month": sale_date.month,
        "day": sale_date.day,
        "weekday": sale_date.isoweekday(),
        "holiday_flag": "1" if sale_date.isoweekday() == 7 else "",
        "hour": 12,
        "minute": 0,
        "second": 0,
        "buyer_sex": "1",
        "buyer_age": "2",
        "item_name": "item",
        "jan_code": "2000000000008",
        "unit_price": 100,
        "quantity": 1,
        "line_total": 100,
        "maker": "maker",
        "category_code": "0110",
        "category_name": DRINK,
        "sale_date": sale_date,
    }
    return defaults | overrides


def make_export_line(sale_date: date = date(2024, 1, 10), **overrides: object) -> str:
    """Format the result of ``make_sale`` as a line of an export file."""
    sale = make_sale(sale_date, **overrides)
    return ",".join(
        "" if sale[name] is None else str(sale[name]) for name in EXPORT_FIELDS.names
    )


def make_export_rows(
    file_name: str, lines: list[str], delivered_at: datetime = datetime(2024, 1, 1)
) -> list[dict]:
    """Build the ``export_lines`` rows for one file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of the named table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a directory and return its path. Omitted tables are written empty."""
    for table_name in TABLES:
        write_parquet_file(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with many ties and duplicates, skewed towards one store."""
    rng = random.Random(seed)
    categories_by_set = {
        "nutrition": [DRINK, SNACK, DRINK],
        "ready_meals": [RICE_BALL, "弁当類", "弁当類"],
        "overlapping": [DRINK, RICE_BALL, f"{DRINK} "],
        "unsold": ["花火"],
    }
    labels = {
        "オフィス街1": "Office1",
        "駅前3": "007",
        "駅前12": "a/b=c",
        "7": "",
        "団地9": "Idle",
    }
    return {
        "receipt_lines": _make_edge_case_feed(rng),
        "line_corrections": _make_edge_case_corrections(rng),
        "export_lines": _make_edge_case_exports(rng),
        "category_sets": [
            {"set_name": set_name, "category_name": category}
            for set_name in categories_by_set
            for category in categories_by_set[set_name]
        ],
        "location_labels": [
            {"location": store, "label": labels[store]} for store in labels
        ],
        "holiday_dates": [{"holiday_date": date(2024, 2, day)} for day in (29, 29, 25)],
        "shelf_weeks": _make_edge_case_shelves(rng),
    }


def make_skewed_tables() -> dict[str, list[dict]]:
    """Skew the edge-case feed: a third is one receipt and a third is duplicates of one row."""
    tables = make_edge_case_tables(seed=11)
    feed = tables["receipt_lines"]
    received_at = datetime(2024, 1, 11)
    large_receipt = [
        make_sale(line_id=-i, jan_code=str(i % 500), received_at=received_at)
        for i in range(1, len(feed))
    ]
    duplicates = [
        make_sale(line_id=10**6, receipt_id="000009", received_at=received_at)
    ] * len(feed)
    return tables | {"receipt_lines": feed + large_receipt + duplicates}


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def _make_edge_case_sale(rng: random.Random) -> dict:
    # Cover weekly dates across a year boundary, a leap day, and the start of daylight saving time.
    weekly_date = date(2023, 11, 5) + timedelta(weeks=rng.randrange(22))
    sale_date = rng.choice(
        [
            weekly_date,
            weekly_date,
            date(2024, 2, 29),
            date(2024, 3, 1),
            date(2024, 3, 10),
        ]
    )
    price = rng.choice(
        [0, 100, 100, 100, 101, 250, 250, 70_000 if rng.random() < 0.1 else 99]
    )
    quantity = rng.choice([1, 1, 1, 1, 2, 3, 0, -1, -2])
    product = rng.randrange(8)
    jan_codes = ["2000000000008", "2000000000107", "20000202"]
    jan_codes += ["2000000000009", "200", "２０", "20000202 ", ""]
    item_names = [
        f"item {product}",
        f"Item {product // 2}",
        f'"🍙 {product}',
        f"ｚ {product}",
        "",
    ]
    categories = [
        DRINK,
        SNACK,
        RICE_BALL,
        RICE_BALL,
        "弁当類",
        f"{DRINK} ",
        "おにぎり･おむすび",
        "",
    ]
    line = make_sale(
        sale_date,
        location=rng.choice(
            ["オフィス街1"] * 4
            + ["駅前3", "駅前3", "駅前12", "オフィス街１", "駅前3 ", "7", ""]
        ),
        receipt_id=rng.choice(["000001", "000002", "000005", ""]),
        hour=rng.choice([0, 2, 2, 3, 12, 23, 25]),
        minute=rng.choice([0, 0, 15, 30, 59]),
        second=rng.choice([0, 0, 1, 59]),
        buyer_sex=rng.choice(["1", "2", ""]),
        item_name=rng.choice(item_names),
        jan_code=jan_codes[product],
        unit_price=price,
        quantity=quantity,
        line_total=price * quantity + rng.choice([0, 0, 0, -20, 5, -1200]),
        maker=rng.choice(["a", "b", ""]),
        category_name=rng.choice(categories),
    )
    if rng.random() < 0.1:
        line |= {
            "weekday": rng.choice([-1, 0, 3, 8]),
            "holiday_flag": rng.choice(["0", "1", ""]),
        }
    return line


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    rows = []
    for line_id in range(1500):
        line = _make_edge_case_sale(rng)
        delay = timedelta(
            hours=rng.choice([0, 13, 30, 900]), microseconds=rng.randrange(10**6)
        )
        received_at = datetime(line["year"], line["month"], line["day"]) + delay
        rows.append(
            _inject_nulls(rng, line) | {"line_id": line_id, "received_at": received_at}
        )
    for row in rng.sample(rows, 240):
        redelivery = {
            "received_at": row["received_at"] + timedelta(days=rng.randint(1, 40))
        }
        rows.append(
            row | rng.choice([{}, redelivery, redelivery | _make_edge_case_sale(rng)])
        )
    rng.shuffle(rows)
    return rows


def _make_edge_case_corrections(rng: random.Random) -> list[dict]:
    rows = []
    for correction_id in range(300):
        is_void = rng.random() < 0.3
        line = (
            dict.fromkeys(SALE_COLUMNS)
            if is_void
            else _inject_nulls(rng, _make_edge_case_sale(rng))
        )
        metadata = {
            "correction_id": correction_id,
            "line_id": rng.randrange(1370, 1530),
            "corrected_at": datetime(2024, rng.randint(1, 3), 1),
            "is_void": is_void,
        }
        rows.append(line | metadata)
    return rows + rng.sample(rows, 20)


def _make_edge_case_shelves(rng: random.Random) -> list[dict]:
    rows = []
    for entry_id in range(900):
        week = {"week_start": date(2023, 12, 5) + timedelta(weeks=rng.randrange(20))}
        rows.append(
            _inject_nulls(rng, _make_edge_case_sale(rng) | week)
            | {"entry_id": entry_id}
        )
    return rows + rng.sample(rows, 30)


def _make_edge_case_exports(rng: random.Random) -> list[dict]:
    def make_lines(count: int) -> list[str]:
        affixes = [("", ""), ("", ""), (BOM, ""), ("", "\r")]
        return [
            make_export_line(**_make_edge_case_sale(rng)).join(rng.choice(affixes))
            for _ in range(count)
        ]

    # Deliberately malformed lines, each with one synthetic defect.
    malformed_lines = [
        "",
        "\r",
        ",".join(EXPORT_FIELDS.names),
        make_export_line(item_name="a,b"),
        make_export_line(month=2, day=30),
        make_export_line(quantity="1.0"),
        make_export_line(unit_price=" 100"),
        make_export_line(line_total=2**31),
    ]
    valid_edge_cases = [
        make_export_line(unit_price="+120", quantity="002", hour="--"),
        make_export_line(unit_price=2_000_000_000, quantity=3),
        make_export_line(item_name="a\rb\tc", category_name=RICE_BALL),
        make_export_line(location="催事場1"),
        make_export_line(location="催事場1", quantity=-1, line_total=-100),
    ]
    original_lines = make_lines(150)
    early = datetime(2024, 1, 5)
    late = datetime(2024, 2, 1)
    split_delivery_rows = make_export_rows("straddling.csv", make_lines(40), late)
    split_delivery_rows[-1]["delivered_at"] = early
    return [
        *make_export_rows("first.csv", original_lines, early),
        *make_export_rows(
            "again/reordered.csv",
            [text.strip(f"{BOM}\r") for text in original_lines[::-1]],
            late,
        ),
        *make_export_rows(
            "changed.csv", [original_lines[1], *original_lines[1:]], late
        ),
        *make_export_rows("damaged.csv", make_lines(100) + malformed_lines, late),
        *make_export_rows("sound.csv", valid_edge_cases, early),
        *make_export_rows("also sound.csv", valid_edge_cases, early),
        *make_export_rows("", malformed_lines, early),
        *split_delivery_rows,
    ]
