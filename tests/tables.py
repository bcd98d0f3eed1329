"""Helpers for building small input tables, either by hand or from randomly sampled edge-case values.

All names, contact details, malformed CSV lines and malformed JSON are synthetic.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloft.sources.schemas import INPUT_SCHEMAS, SALES_RECORD

CSV_HEADER = ",".join(SALES_RECORD.names)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows as Parquet using the table's declared schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data directory. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_sale(
    line_id: int, revision: int = 1, received: str = "2024-01-02", **overrides: object
) -> dict:
    """Build a sales export row. Defaults to a single-line order for one unit at 10.00 on 2024-01-01."""
    defaults = {
        "order_id": line_id,
        "ordered_at": at("2024-01-01"),
        "quantity": 1,
        "unit_price": Decimal(10),
    }
    return (
        {"line_id": line_id, "revision": revision, "received_at": at(received)}
        | defaults
        | overrides
    )


def make_customer_change(
    change_id: int,
    customer_id: int,
    changed: str,
    received: str | None = None,
    **overrides: object,
) -> dict:
    """Build a customer change feed row. The received time defaults to the change time."""
    timestamps = {"changed_at": at(changed), "received_at": at(received or changed)}
    return (
        {"change_id": change_id, "customer_id": customer_id, "is_deleted": False}
        | timestamps
        | overrides
    )


def record(line_id: int, revision: int = 1, **fields: object) -> str:
    """Build a sales CSV record. Defaults to a single-line order for one unit at 10.00 on 2025-01-05."""
    defaults = {
        "order_id": line_id,
        "ordered_at": "2025-01-05 10:00:00",
        "quantity": 1,
        "unit_price": "10.00",
    }
    values = {"line_id": line_id, "revision": revision} | defaults | fields
    return ",".join(str(values.get(name, "")) for name in SALES_RECORD.names)


def make_csv_archive_rows(file_name: str, *records: str) -> list[dict]:
    """Build the archive table rows for a delivered CSV file, including its header."""
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate([CSV_HEADER, *records], 1)
    ]


_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "Unknown",
    "plain",
    "Plain",
    " plain ",
    "éé",
    "чай",
    "📦",
    "\uff5e",
    'a "b", c\\',
]
_NOTES = [
    *_TEXTS,
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    "\\N",
    "#x",
    "\ttab",
    "\0",
    "\ufeffx",
    "word " * 3000,
]
_INTEGERS = [
    "",
    " 7 ",
    '"8"',
    "-3",
    "007",
    "+1",
    "1.0",
    "1e2",
    "٣",
    "two",
    "2147483648",
    "9223372036854775808",
    "\t1",
]
_DECIMALS = [
    "",
    "0",
    "-1.5",
    '"1,50"',
    "1.50",
    "1.",
    ".5",
    "1.23456",
    "1.234",
    "100",
    "9" * 11,
    '" 0,25 "',
    "0.005",
]
_TIMES = [
    *("", "05.01.2025 10:00:00", '"2025-03-30 02:30:00"', "29.02.2024 23:59:59"),
    *("2025-02-30 10:00:00", "2025-1-5 10:00:00", "2025-01-05", "0000-01-05 10:00:00"),
    *("2025-01-05 24:00:00", "2025-01-05 10:00:60", "2025-01-05T10:00:00"),
]
_CSV_TEXTS = [
    "",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    " pad ",
    "чай",
    "NULL",
    '"\\"',
    *"📦\\#\t\0\uffff",
]
_MALFORMED_CSV_FIELDS = ['a"b', '"open', '"a"b', ' "a"', '"a" ', "a,b"]
_MALFORMED_JSON_BODIES = [
    None,
    "",
    " ",
    "[]",
    "7",
    "null",
    "<html>",
    '{"items": [',
    "{} x",
    "{},{}",
    "{}]",
    "{'a': 1}",
    "{}",
]
_INSTANTS = [
    *(None, "", "soon", 7),
    *(
        "2024-02-30T10:00:00Z",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00Z",
    ),
]


class _EdgeCaseTableGenerator(random.Random):
    """Generate tables from low-cardinality IDs and timestamps so that ties, duplicates and hot keys are common."""

    def pick(self, *values: object) -> object:
        return self.choice(values)

    def ident(self, upper_bound: int) -> int | None:
        """Return a random ID, skewed toward the hot key 1. It may be null, negative or a large outlier."""
        return self.choices(
            [1, self.randint(-1, upper_bound), 1 << 40, None], [33, 60, 2, 5]
        )[0]

    def key(self, upper_bound: int) -> int:
        return self.ident(upper_bound) or 0

    def moment(self) -> datetime:
        day = date(2023, 10, 1) + timedelta(
            days=self.pick(7, 7, 1) * self.randint(0, 70)
        )
        return datetime.combine(day, datetime.min.time()) + timedelta(
            seconds=self.pick(0, 0, 9000, 86399, 0.25)
        )

    def decimal(self, *values: str) -> Decimal | None:
        return self.pick(None, *map(Decimal, values))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
        self.shuffle(rows)
        return rows

    def sales_flat(self) -> list[dict]:
        line_ids = [*range(-2, 400), 1 << 40]
        revisions = [
            (line_id, revision)
            for line_id in line_ids
            for revision in self.sample(range(5), self.pick(1, 1, 3))
        ]
        return self.with_copies(
            [self._revision(line_id, revision) for line_id, revision in revisions]
        )

    def _revision(self, line_id: int, revision: int) -> dict:
        ordered_at = self.moment()
        return {
            "line_id": line_id,
            "revision": revision,
            "received_at": self.moment(),
            "order_id": self.key(70),
            "ordered_at": self.pick(None, *[ordered_at] * 9),
            "customer_id": self.ident(40),
            "segment": self.choice(_TEXTS),
            "city_id": self.ident(12),
            "channel": self.pick(
                None, "web", "web", "app", "shop", "Web", "other_channels", ""
            ),
            "payment": self.pick(None, "card", "card", "Card", "card\n", "", "карта"),
            "shipping_fee": self.decimal("0", "0.01", "4.99", "-1", "1000000.07"),
            "order_total": self.decimal("0", "10", "14.99"),
            "product_id": self.ident(25),
            "product_name": self.choice(_TEXTS),
            "brand": self.choice(_TEXTS),
            "category_id": self.ident(22),
            "supplier_id": self.ident(45),
            "quantity": self.pick(None, 0, -1, -3, 1, 1, 1, 2, 5, 100000),
            "unit_price": self.decimal(
                "0",
                "0.01",
                "0.05",
                "-2",
                *["10"] * 3,
                "30",
                "30.01",
                "3.33",
                "9999999.99",
            ),
            "discount": self.decimal(
                "0", "0.5", "0.1", "1", "1.0001", "-0.05", "0.3333"
            ),
            "status": self.pick(None, "open", "shipped", "closed", "Open ", ""),
            "ship_date": self.pick(
                None,
                *[
                    ordered_at.date() + timedelta(days)
                    for days in (-2, 0, 1, 3, 9, 200)
                ],
            ),
            "returned": self.pick(None, True, False, False),
            "note": self.choice(_NOTES),
        }

    def sales_csv(self) -> list[dict]:
        file_names = [
            "a.csv",
            "B20250312.csv",
            "a b+c%20=.csv",
            "_д.csv",
            "\uff5e.csv",
            "📦.csv",
            "007",
        ]
        files = [
            make_csv_archive_rows(
                name, *[self._record(i / 30) for _ in range(20 + 10 * i)]
            )
            for i, name in enumerate(file_names)
        ]
        return [
            row
            for rows in [
                *files,
                make_csv_archive_rows("empty.csv"),
                make_csv_archive_rows("blank.csv", "", "  "),
            ]
            for row in rows
        ]

    def _record(self, edge_case_rate: float) -> str:
        if self.random() < edge_case_rate / 2:
            return self.pick(
                "",
                "   ",
                "\t",
                CSV_HEADER,
                "\ufeff" + record(1),
                "," * 11,
                "1;1;1",
                record(2)[:-1],
            )
        base_values = {
            "order_id": self.key(20),
            "city_id": self.key(12),
            "ordered_at": f"{self.moment():%Y-%m-%d %H:%M:%S}",
        }
        fields = record(
            self.randint(350, 450), self.randint(1, 4), **base_values
        ).split(",")
        for position, field in enumerate(SALES_RECORD):
            values_by_type = {
                "string": _CSV_TEXTS,
                "decimal": _DECIMALS,
                "timestamp_ntz": _TIMES,
            }
            values = values_by_type.get(field.dataType.typeName(), _INTEGERS)
            if values is _CSV_TEXTS or self.random() < edge_case_rate:
                fields[position] = self.choice(
                    _MALFORMED_CSV_FIELDS
                    if self.random() < edge_case_rate / 3
                    else values
                )
        return ",".join(fields)

    def customer_changes(self) -> list[dict]:
        dates = [
            "1990-02-03",
            "03.02.1990",
            " 1990-02-03 ",
            "1990-02-03\n",
            "1900-01-01",
            "1990-02-30",
            "1990-2-3",
        ]
        emails = [None, "", "x", "a@b@c", "no@example.test"]
        return self.with_copies(
            [
                {
                    "change_id": change_id,
                    "customer_id": self.key(70),
                    "changed_at": self.moment(),
                    "received_at": self.moment(),
                    "is_deleted": self.random() < 0.15,
                    "full_name": self.pick(
                        None,
                        *["".join(self.choices("aAbя📦 \t\xa0", k=self.randint(0, 7)))]
                        * 9,
                    ),
                    "email": self.pick(
                        *emails, f" U{self.randint(0, 90)}@Example.test"
                    ),
                    "phone": self.pick(
                        None,
                        "123",
                        "0000000000",
                        "٣" * 10,
                        f"+9 (555) 010-{self.randint(0, 90):04}",
                    ),
                    "birth_date": self.pick(None, *dates),
                    "city_id": self.pick(None, 1, 1, 1, 1, 2, 99),
                    "tier": self.pick(
                        None, "basic", "basic", "gold", "Gold", " ", "Unknown"
                    ),
                }
                for change_id in range(240)
            ]
        )

    def product_snapshots(self) -> list[dict]:
        tags = [
            None,
            [],
            [None],
            [" ", ""],
            ["a"],
            ["a", "B"],
            ["B", "a"],
            [" A ", "a", None, "Ч"],
            ["a, B"],
        ]
        rows = []
        for product_id in range(22):
            attributes = {}
            for day in (
                date(2023, 10, 8),
                date(2024, 1, 1),
                date(2024, 4, 1),
                date(2024, 7, 1),
                date(2024, 10, 1),
            ):
                updates = {
                    "product_name": self.choice(_TEXTS),
                    "brand": self.choice(_TEXTS),
                    "category_id": self.ident(22),
                    "supplier_id": self.ident(45),
                    "list_price": self.decimal("10", "12.5"),
                    "unit_cost": self.decimal("0", "6.66"),
                    "tags": self.choice(tags),
                }
                attributes = {
                    name: (
                        attributes[name]
                        if attributes and self.random() < 0.8
                        else updates[name]
                    )
                    for name in updates
                }
                if self.random() < 0.7:
                    rows.append(
                        {"product_id": product_id, "snapshot_date": day} | attributes
                    )
        return self.with_copies(rows)

    def _parent(self, node_id: int, node_count: int) -> int | None:
        """Pick a parent ID. Usually the previous ID, to form deep chains; other choices yield roots, orphans or cycles."""
        return self.choices(
            [node_id - 1, None, 999, node_id, self.randint(0, node_count), 1],
            [60, 6, 3, 2, 10, 19],
        )[0]

    def _tree(self, entity: str, node_count: int) -> list[dict]:
        return [
            {
                f"{entity}_id": node_id,
                f"{entity}_name": self.choice(_TEXTS),
                "parent_id": self._parent(node_id, node_count),
            }
            for node_id in range(node_count)
        ]

    def supplier_register(self) -> list[dict]:
        return [
            supplier | {"city_id": self.ident(12)}
            for supplier in self._tree("supplier", 40)
        ]

    def categories(self) -> list[dict]:
        return self._tree("category", 20)

    def cities(self) -> list[dict]:
        return [
            {
                "city_id": city_id,
                "city_name": self.choice(_TEXTS),
                "country": self.pick(None, "A", "B", "a"),
                "region": self.pick(None, "North", "South", "Unknown", ""),
                "currency": self.pick(None, "AAA", "AAA", "BBB", "aaa"),
            }
            for city_id in range(10)
        ]

    def _responses(self, payloads: list[dict]) -> list[dict]:
        bodies = [
            json.dumps(payload, indent=self.pick(None, 1)) for payload in payloads
        ] + _MALFORMED_JSON_BODIES
        statuses = [200] * 8 + [500, None]
        return [
            {
                "request_id": request_id,
                "fetched_at": self.moment(),
                "http_status": self.choice(statuses),
                "body": body,
            }
            for request_id, body in enumerate(bodies + bodies[:10])
        ]

    def _mistyped(self, value: object) -> object:
        return (
            self.pick(None, 7, "7", 7.5, True, [], {}, [[1]])
            if self.random() < 0.07
            else value
        )

    def _object(self, **members: object) -> object:
        return self._mistyped(
            {
                key: self._mistyped(value)
                for key, value in members.items()
                if self.random() < 0.95
            }
        )

    def api_payloads(self) -> list[dict]:
        def make_event() -> object:
            timestamp = f"{self.moment():%Y-%m-%dT%H:%M:%S}{self.pick('Z', 'Z', '+05:30', '-08:00')}"
            status = self.pick("accepted", "delivered", "delivered", "Delivered", "")
            return self._object(
                status=status,
                at=timestamp if self.random() < 0.85 else self.choice(_INSTANTS),
            )

        def make_item() -> object:
            events = [make_event() for _ in range(self.randint(0, 5))]
            return self._object(
                parcel=f"P{self.key(30)}",
                order_id=self.ident(70),
                events=events,
                Parcel="other",
            )

        def make_body() -> object:
            return self._object(
                carrier=self.choice(_TEXTS),
                items=[make_item() for _ in range(self.randint(0, 6))],
            )

        nested_payload = {"": {"a.b": [[[[[[[[{"k": [None, 1e30, False]}]]]]]]]]}}
        return self._responses(
            [nested_payload, nested_payload, *[make_body() for _ in range(70)]]
        )

    def fx_payloads(self) -> list[dict]:
        def make_body() -> object:
            day = self.pick(
                *[f"{self.moment():%Y-%m-%d}"] * 8,
                "2024-02-30",
                "2024-1-1",
                "01.01.2024",
            )
            rates = {
                code: self.pick(0, -1, 2, 0.1234565, 1e-9, 15.5, 1.25e2)
                for code in ("AAA", "BBB", "aaa", "")
            }
            return self._object(date=day, rates=self._object(**rates))

        return self._responses([make_body() for _ in range(60)])

    def load_log(self) -> list[dict]:
        def pick_table_name() -> str:
            return f"t{self.key(9)}"

        def pick_timestamp() -> datetime:
            return at("2024-03-30") + timedelta(
                days=self.randint(0, 3), minutes=self.pick(0, 30, 150, 1439.99)
            )

        return self.with_copies(
            [
                {
                    "entry_id": entry_id,
                    "load_id": f"run{self.key(12)}",
                    "table_name": pick_table_name(),
                    "status": self.pick("started", "started", "succeeded", "failed"),
                    "logged_at": pick_timestamp(),
                    "row_count": self.pick(None, 0, 100),
                    "error": self.pick(None, "", "\nlate", "first\r\nsecond", "plain"),
                    "inputs": self.pick(
                        [pick_table_name(), "raw", None], *[None, []] * 8
                    ),
                }
                for entry_id in range(250)
            ]
        )

    def sales_targets(self) -> list[dict]:
        return self.with_copies(
            [
                {
                    "target_id": target_id,
                    "team_id": self.key(2),
                    "issued_at": self.pick(at("2023-09-01"), self.moment()),
                    "target_month": self.moment().date(),
                    "region": self.pick(None, "North", "North", "north ", "Unknown"),
                    "category_id": self.ident(2),
                    "target_revenue": self.decimal("0", "-5", "100", "33.33"),
                }
                for target_id in range(400)
            ]
        )

    def erasure_requests(self) -> list[dict]:
        requests = [
            {
                "erasure_id": erasure_id,
                "customer_id": customer_id,
                "requested_at": self.moment(),
            }
            for erasure_id, customer_id in enumerate([0, 1, 1, 3, None, 10**9])
        ]
        return requests + requests[:2]

    def lineitem(self) -> list[dict]:
        prices = [None, float("nan"), float("inf"), 1.005, -2.675, 10.0, 0.01, 12345.67]
        discounts = [None, float("-inf"), 0.0, 0.5, 0.12345, 1.5]
        return [
            {
                "l_orderkey": self.key(25),
                "l_extendedprice": self.choice(prices),
                "l_discount": self.choice(discounts),
            }
            for _ in range(150)
        ]

    def orders(self) -> list[dict]:
        return [
            {
                "o_orderkey": key,
                "o_custkey": self.ident(12),
                "o_orderdate": self.pick(None, *[self.moment()] * 5),
            }
            for key in range(20)
        ]

    def customer(self) -> list[dict]:
        return [
            {"c_custkey": key, "c_nationkey": self.pick(None, 0, 1, 2, 3)}
            for key in range(10)
        ]

    def nation(self) -> list[dict]:
        return [{"n_nationkey": key, "n_regionkey": key} for key in range(3)]

    def region(self) -> list[dict]:
        return [
            {"r_regionkey": 0, "r_name": "EAST"},
            {"r_regionkey": 1, "r_name": None},
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with edge cases that still satisfy their data contracts."""
    generator = _EdgeCaseTableGenerator(seed)
    return {name: getattr(generator, name)() for name in INPUT_SCHEMAS}
