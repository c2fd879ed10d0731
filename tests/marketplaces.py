"""Small marketplace datasets for tests. All rows, including malformed values, are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallwatch.sources.schemas import TABLE_SCHEMAS

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

INVALID_TIMESTAMPS = (
    "",
    "pending",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2023-02-30 10:00:00",
    "2023-05-01 24:00:00",
    "2023-05-01 10:00:60",
    "2023-05-01",
    "2023-5-1 10:00:00",
    "2023-05-01T10:00:00",
    "2023-05-01 10:00:00Z",
    "2023-05-01 10:00:00.5",
    " 2023-05-01 10:00:00",
    "2023-05-01 10:00:00\n",
)


def read(input_dir: Path) -> Tables:
    """Read the rows of the seven Parquet tables in ``input_dir``."""
    return {
        name: pq.read_table(input_dir / f"{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def write(tables: Tables, output_dir: Path) -> str:
    """Write the seven tables as Parquet. Missing tables are empty and missing columns are null."""
    for name in TABLE_SCHEMAS:
        write_table(name, tables.get(name, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_table(name: str, rows: list[dict], path: Path) -> None:
    """Write rows of the table ``name`` as one Parquet file."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_as_csv(tables: Tables, output_dir: Path, line_ending: str = "\r\n") -> str:
    """Write the tables with the standard library CSV writer, reversing the column order."""
    for name, rows in tables.items():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, list(reversed(TABLE_SCHEMAS[name])), lineterminator=line_ending
            )
            writer.writeheader()
            writer.writerows(rows)
    return str(output_dir)


def union_marketplaces(*datasets: Tables) -> Tables:
    """Union marketplace datasets table by table. Their IDs must not overlap."""
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in TABLE_SCHEMAS
    }


def write_with_edge_cases(input_dir: Path, output_dir: Path) -> str:
    """Copy the tables in ``input_dir`` to ``output_dir``, appending the edge-case rows."""
    return write(
        union_marketplaces(read(input_dir), make_edge_case_tables()), output_dir
    )


def make_order(
    order_id,
    customer_id,
    purchased_at,
    delivered_at=None,
    estimated_at=None,
    status="delivered",
) -> dict:
    """Build a ``market_orders`` row."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": purchased_at,
        "order_delivered_customer_date": delivered_at,
        "order_estimated_delivery_date": estimated_at,
    }


def make_order_item(order_id, seller_id, product_id, price, number=1) -> dict:
    """Build an ``order_items`` row."""
    return {
        "order_id": order_id,
        "order_item_id": number,
        "product_id": product_id,
        "seller_id": seller_id,
        "price": None if price is None else Decimal(str(price)),
    }


def make_review(order_id, score, review_id="r") -> dict:
    """Build an ``order_reviews`` row."""
    return {"review_id": review_id, "order_id": order_id, "review_score": score}


def accounts(**buyers: str | None) -> list[dict]:
    """Build ``buyer_accounts`` rows from a mapping of customer ID to unique buyer ID."""
    return [
        {"customer_id": key, "customer_unique_id": buyer_id}
        for key, buyer_id in buyers.items()
    ]


def products(**categories: str | None) -> list[dict]:
    """Build ``products`` rows from a mapping of product ID to untranslated category name."""
    return [
        {"product_id": key, "product_category_name": name}
        for key, name in categories.items()
    ]


def translations(**english_names: str | None) -> list[dict]:
    """Build ``category_translation`` rows from a mapping of category name to English name."""
    columns = TABLE_SCHEMAS["category_translation"]
    return [dict(zip(columns, names, strict=True)) for names in english_names.items()]


def make_worked_example_tables() -> Tables:
    """Build two sellers and five orders: one has an invalid timestamp and one has no items."""
    return {
        "market_orders": [
            make_order(
                "o1",
                "c1",
                "2018-01-01 00:00:00",
                "2018-01-06 00:00:00",
                "2018-01-10 00:00:00",
            ),
            make_order(
                "o2",
                "c2",
                "2018-01-15 00:00:00",
                "2018-01-27 12:00:00",
                "2018-01-25 00:00:00",
            ),
            make_order(
                "o3",
                "c3",
                "2018-03-01 00:00:00",
                None,
                "2018-03-10 00:00:00",
                "shipped",
            ),
            make_order(
                "o4", "c4", "garbage", "2018-02-05 00:00:00", "2018-02-10 00:00:00"
            ),
            make_order(
                "o5",
                "c5",
                "2018-02-01 00:00:00",
                None,
                "2018-02-10 00:00:00",
                "canceled",
            ),
        ],
        "order_items": [
            make_order_item("o1", "A", "p1", 40),
            make_order_item("o1", "A", "p2", 20, number=2),
            make_order_item("o1", "B", "p3", 10, number=3),
            make_order_item("o2", "A", "p1", 39),
            make_order_item("o3", "A", "p3", 199),
            make_order_item("o4", "B", "p1", 5),
        ],
        "order_reviews": [
            make_review("o1", 5, "r1"),
            make_review("o1", 4, "r2"),
            make_review("o2", 2, "r3"),
        ],
        "buyer_accounts": accounts(c1="u1", c2="u1", c3="u2", c4="u3", c5="u4"),
        "sellers": [
            {"seller_id": "A", "seller_city": "Lakeside", "seller_state": "LK"}
        ],
        "products": products(p1="brinquedos", p2="livros", p3=None),
        "category_translation": translations(brinquedos="toys"),
    }


def make_edge_case_tables() -> Tables:
    """Build a marketplace dataset with a high proportion of edge cases.

    Includes nulls, orphaned foreign keys, duplicate rows, tied timestamps and categories, refunds,
    out-of-range scores, timestamps in a DST gap, and names that collide with built-in labels.
    """
    rng = random.Random(7)
    seller_ids = ["odd-hot"] * 6
    seller_ids += ["odd-A", "odd-a", "odd-é", "odd-😀", "odd-'q'", "odd-unlisted", None]
    prices = [10, 10, 19.99, 0.01, 250, 1200.5, 0, -1, -30, None]
    scores = [1, 2, 3, 4, 4, 5, 5, 5, 0, 6, 4.5, float("nan"), None]
    statuses = ["delivered"] * 8 + ["Delivered", "delivered ", "canceled", None]
    tables: Tables = {"market_orders": [], "order_items": [], "order_reviews": []}

    def format_or_corrupt(timestamp: datetime) -> str | None:
        return (
            rng.choice([None, *INVALID_TIMESTAMPS])
            if rng.random() < 0.1
            else str(timestamp)
        )

    for number in range(240):
        order_id = f"odd-{number}"
        purchased_at = datetime(2023, 3, 12, 2, 30) + timedelta(
            days=rng.choice(range(0, 420, 20))
        )
        estimated_at = purchased_at.replace(hour=0, minute=0) + timedelta(days=10)
        delivered_at = estimated_at + timedelta(
            hours=rng.choice([-1200, -96, -96, -12, 0, 12, 48, 2400])
        )
        customer_id = rng.choice(
            ["c1", "c1", "c2", "c3", "c4", "c5", "c-unknown", None]
        )
        tables["market_orders"].append(
            make_order(
                order_id,
                customer_id,
                format_or_corrupt(purchased_at),
                format_or_corrupt(delivered_at),
                format_or_corrupt(estimated_at),
                rng.choice(statuses),
            )
        )
        order_id_choices = [order_id] * 18 + ["odd-unknown", None]
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            product_id = rng.choice(
                ["p1", "p2", "p3", "p4", "p5", "p6", "p-unknown", None]
            )
            row = make_order_item(
                rng.choice(order_id_choices),
                rng.choice(seller_ids),
                product_id,
                rng.choice(prices),
            )
            row["order_item_id"] = rng.choice([1, 2, None])
            row["shipping_limit_date"] = rng.choice([purchased_at, delivered_at, None])
            tables["order_items"] += [row] * rng.choice([1, 1, 1, 2])
        for _ in range(rng.choice([0, 1, 1, 3])):
            row = make_review(
                rng.choice(order_id_choices),
                rng.choice(scores),
                rng.choice(["a", "b", None]),
            )
            row["review_answer_timestamp"] = rng.choice([delivered_at, None])
            tables["order_reviews"] += [row] * rng.choice([1, 1, 1, 2])

    return tables | {
        "buyer_accounts": accounts(
            c1="reseller", c2="reseller", c3="u3", c4="U3", c5=None
        ),
        "sellers": [
            {
                "seller_id": "odd-hot",
                "seller_city": ' "Port", of\ncall ',
                "seller_state": "All",
            },
            {"seller_id": "odd-A", "seller_city": "back\\slash", "seller_state": "qb"},
            {"seller_id": "odd-a", "seller_city": None, "seller_state": None},
            {"seller_id": "odd-é", "seller_city": "é", "seller_state": "Unknown"},
            {"seller_id": "odd-idle", "seller_city": "Nowhere", "seller_state": "ID"},
        ],
        "products": products(
            p1="um", p2="dois", p3="tres", p4="Zebra's ", p5=None, p6="Other"
        ),
        "category_translation": translations(um="shared", dois="shared", tres=None),
    }
