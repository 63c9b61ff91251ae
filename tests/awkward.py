"""Generate a random export from low-cardinality values to force ties, duplicates and orphan keys.

All names, contact details, chat questions and malformed CSV lines are synthetic test data.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tests.support import change, customer, line, order, order_return, product
from tillhouse.sources import schemas

NAMES = [
    "Ona Pell",
    "ona pell",
    " Ona  Pell ",
    "",
    " \u00a0",
    "X",
    'Bo "Q" Lee, Jr.',
    "Tab\tBack\\slash",
    "Two\r\nLines",
    "𠮷田 花子",
    "éva\u2003b\u0085c",
]
PRODUCT_NAMES = [
    'Urn 24"',
    "Lamp, Green",
    " Lamp",
    "Lamp",
    "A very long name of a chair",
    "Écru",
]
CITIES = ["Velora", "VELORA", "Vélörá", "Velora ", "Osk"]
REGIONS = ["West", "West", "WEST", "West ", "East", "Söüth"]
POSTAL_CODES = [None, "", " ", "12", "123", " 12345 ", "AB1 2CD", "𠮷𠮷𠮷𠮷"]
STATUSES = [None, "", "Pending", "pending", "Approved", "Yes"]
SALES_AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.01", "0.05", "8.00", "8.00", "8765.43")
]
DISCOUNTS = [
    Decimal(text) for text in ("0.00", "-0.05", "0.09", "0.10", "0.20", "317.29")
]
DATES = [
    date(2013, 12, 31),
    date(2014, 1, 1),
    date(2024, 12, 1),
    date(2024, 12, 2),
    date(2025, 1, 31),
    date(2025, 12, 28),
]
LAST_SUCCESS = datetime(2025, 12, 3, 18)
TIMESTAMPS = [
    datetime(2024, 3, 31, 2, 30, 0, 1),
    LAST_SUCCESS,
    datetime(2025, 12, 14),
    datetime(2025, 12, 14, 0, 0, 0, 1),
    datetime(2026, 1, 5, 9),
]
CONTACTS = [
    None,
    "",
    " ",
    "cash",
    "123",
    "1234",
    "555-0100",
    "000-00-0000",
    "0000 0000 0000 1234",
]
CONTACTS += ["00000000012", "٣٣٣٣٣ 12"]
EMAILS = [None, "", " ", "none", "@x.example", "a@x.example", " 𠮷ab@c@x.example\u00a0"]
QUESTION_WORDS = (
    "Total SALES by region regions profit per city returns) topmost top it's ? why"
)
TEMPLATES = [
    "sales:region",
    "profit:customer_name",
    "quantity:category_name",
    "sales:store",
    "",
]

ORDER_HEADERS = [
    "order_id,customer_id,order_date,order_priority,product_id,quantity,sales_amount,discount,"
    "shipping_cost,ship_date,ship_mode",
    'product_id,"order_id",note,order_date,customer_id,sales_amount,discount',
    "order_id,order_date,product_id",
    "order_id,customer_id,order_date,Product_Id,é,,note,note",
]
RETURN_HEADERS = [
    "return_status,return_id,return_region",
    "return_region,order_id,return_id",
    "return_id",
    "returned,order_id",
]
VALID_FIELDS = {
    "order_date": ["2025-11-28", "2024-02-29"],
    "ship_date": ["", "2025-12-01"],
    "quantity": ["", "+3", "-1", "007", "2147483647"],
    "sales_amount": [
        "",
        "26.31",
        "0.005",
        "-0.015",
        "12",
        "0.3349999999999999999999999999",
    ],
    "discount": ["", "0.1", "0.125", "0.30000000000000004", "999.994"],
    "shipping_cost": ["", "1.15", "-2", "0.0000000000000000000000000000000000000001"],
}
INVALID_FIELDS = {
    "order_date": [
        "",
        "2025-02-30",
        "28.11.2025",
        "2025-1-2",
        " 2025-11-28",
        "0000-01-01",
    ],
    "ship_date": ["soon", "2025-12-01 00:00"],
    "quantity": ["two", "1.0", "2147483648", " 1", "٣"],
    "sales_amount": ["$5", "1,000.00", "1e3", ".5", "5.", "9999999999.995"],
    "discount": ["10%", "999.995"],
    "shipping_cost": ["NaN", "99999999999"],
}


class _RowGenerator:
    """Random row generator. Each entity's first id is a hot key and its highest ids are orphans."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def id(self, prefix, count):
        return f"{prefix}{0 if self.random.random() < 0.3 else self.random.randrange(count)}"

    def order_id(self):
        return _make_order_id(int(self.id("", 50)))

    def customer(self, customer_id):
        return customer(
            customer_id,
            customer_name=self.pick(NAMES),
            country=self.pick(["Norland", "NORLAND", "Osk"]),
            state=self.pick(["Fell", "Dale"]),
            city=self.pick(CITIES),
            postal_code=self.pick(POSTAL_CODES),
            region=self.pick(REGIONS),
            segment_name=self.pick([None, "Consumer", ""]),
            tbl_last_dt=self.pick(TIMESTAMPS),
        )

    def product(self, product_id):
        values = {
            "product_name": self.pick(PRODUCT_NAMES),
            "subcategory_id": self.id("S", 5),
        }
        return product(product_id, **values, tbl_last_dt=self.pick(TIMESTAMPS))

    def order(self, order_id):
        priority = self.pick(["High", "Low", "low"])
        values = {"order_date": self.pick(DATES), "order_priority": priority}
        return order(
            order_id, self.id("C", 24), **values, tbl_last_dt=self.pick(TIMESTAMPS)
        )

    def line(self, order_id, product_id):
        return line(
            order_id,
            product_id,
            quantity=self.pick([0, 1, 3]),
            sales=self.pick(SALES_AMOUNTS),
            discount=self.pick(DISCOUNTS),
            profit=self.pick(SALES_AMOUNTS) * self.pick([1, -1]),
            ship_date=self.pick(DATES),
            shipping_cost=self.pick(SALES_AMOUNTS),
            tbl_last_dt=self.pick(TIMESTAMPS),
        )

    def order_return(self, return_id):
        return order_return(
            return_id,
            self.pick([None, *(self.order_id() for _ in range(8))]),
            return_status=self.pick(STATUSES),
            return_region=self.pick([None, "", "West"]),
            tbl_last_dt=self.pick(TIMESTAMPS),
        )

    def change(self, change_id, line_keys):
        versions = {
            "customer_row": self.customer(self.id("C", 23)),
            "product_row": self.product(self.id("P", 14)),
            "order_row": self.order(self.order_id()),
            "line_row": self.line(
                *self.pick([*line_keys[:3], self.line_key(), self.line_key()])
            ),
            "return_row": self.order_return(self.id("RET-", 40)),
        }
        structs = dict(
            self.random.sample(sorted(versions.items()), self.pick([0, 1, 1, 1, 1, 2]))
        )
        for version in structs.values():
            if self.random.random() < 0.2:
                version[self.pick(list(version))] = None
        return change(change_id, self.pick(TIMESTAMPS), **structs)

    def line_key(self):
        return self.order_id(), self.id("P", 15)

    def cell(self, name):
        if name in VALID_FIELDS:
            text = self.pick(
                (INVALID_FIELDS if self.random.random() < 0.06 else VALID_FIELDS)[name]
            )
        elif name in ("order_id", "return_id"):
            text = self.pick(
                ["", self.order_id(), self.order_id(), *["NEW-1", "NEW-2", "O47"] * 2]
            )
        elif name in ("customer_id", "product_id"):
            text = self.pick([self.id(name[0].upper(), 15)] * 2 + ["X1"])
        else:
            text = self.pick(["", " padded ", "Low", 'say "hi", twice', "\\"])
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if "," in text or self.random.random() < 0.1 else text

    def upload(self, file_id):
        kind = self.pick(["orders", "orders", "returns"])
        header = self.pick(ORDER_HEADERS if kind == "orders" else RETURN_HEADERS)
        csv_lines = [header]
        for _ in range(self.pick([0, 5, 25])):
            text = ",".join(self.cell(name.strip('"')) for name in header.split(","))
            malformed_lines = [
                "",
                text + ",more",
                '"' + text.replace('"', ""),
                "subtotal",
            ]
            csv_lines.append(
                self.pick(malformed_lines) if self.random.random() < 0.15 else text
            )
        metadata = {
            "file_id": file_id,
            "file_kind": kind,
            "uploaded_at": self.pick(TIMESTAMPS),
        }
        rows = [
            metadata | {"line_no": n, "line_text": text}
            for n, text in enumerate(csv_lines)
        ]
        return rows[1:] if file_id % 13 == 0 else rows

    def form(self, entry_id):
        order_id = self.order_id()
        return {
            "entry_id": entry_id,
            "submitted_at": self.pick(TIMESTAMPS),
            "form_kind": self.pick(["order", "line", "line", "return", "Order"]),
            "customer_name": self.pick([None, "New Name", "new", "\u00a0", *NAMES]),
            "segment_name": self.pick([None, "Consumer"]),
            "market": self.pick([None, "Home"]),
            "region": self.pick([None, "Central", "South", *REGIONS]),
            "order_priority": self.pick([None, "Low"]),
            "order_date": self.pick([None, *DATES]),
            **{name: self.pick(CONTACTS) for name in ("phone", "credit_card", "ssn")},
            "email": self.pick(EMAILS),
            "order_id": self.pick([None, " ", f"\u00a0{order_id}\t", *[order_id] * 6]),
            "product_name": self.pick(
                [None, "\n", "New Lamp", " New Lamp ", *PRODUCT_NAMES]
            ),
            "subcategory_id": self.pick([None, "S1", "S9"]),
            "quantity": self.pick([None, 2]),
            "sales": self.pick([None, *SALES_AMOUNTS]),
            "discount": self.pick([None, Decimal("12.50"), Decimal("33.33")]),
            "shipping_cost": self.pick([None, *SALES_AMOUNTS]),
            "ship_mode": self.pick([None, "Same Day"]),
            "ship_date": self.pick([None, *DATES]),
            "returned": self.pick([None, "Yes", "No"]),
        }

    def question(self, question_id):
        words = self.random.choices(QUESTION_WORDS.split(), k=self.random.randrange(5))
        text = self.pick([" ", "\u00a0", ",\n"]).join(words)
        return {
            "question_id": question_id,
            "asked_at": self.pick(TIMESTAMPS),
            "session_id": self.pick([None, int(self.id("", 20)), int(self.id("", 20))]),
            "user_role": self.pick([None, "Store Manager", "Executive"]),
            "question": self.pick([None, *[text] * 9]),
            "template": self.pick([None, None, self.pick(TEMPLATES)]),
        }


def _make_order_id(number):
    return {1: "TEST-1", 2: "test-2", 3: " TEST-3", 48: "TEST-48"}.get(
        number, f"O{number}"
    )


def generate_edge_case_tables(seed):
    """Generate rows for every table of an export, in random order."""
    generator = _RowGenerator(seed)
    audit_cols = {"tbl_last_dt": TIMESTAMPS[0]}
    categories = {"G0": "Technology", "G1": "Furniture", "G2": "Unused"}
    subcategories = [("Parts", "G0"), ("Parts", "G1"), ("Phones", "G0"), ("Lost", "G9")]
    line_keys = list(dict.fromkeys(generator.line_key() for _ in range(170)))
    changes = [
        generator.change(number, line_keys[number % 50 :]) for number in range(1, 160)
    ]
    forms = [generator.form(number) for number in range(-2, 250)]
    runs = [
        ("SUCCESS", TIMESTAMPS[0]),
        ("SUCCESS", LAST_SUCCESS),
        ("success", TIMESTAMPS[2]),
    ]
    runs += [("FAILED", generator.pick(TIMESTAMPS)) for _ in range(10)]
    tables = {
        schemas.CATEGORY: [
            {"category_id": key, "category_name": name, **audit_cols}
            for key, name in categories.items()
        ],
        schemas.SUBCATEGORY: [
            {
                "subcategory_id": f"S{n}",
                "subcategory_name": name,
                "category_id": key,
                **audit_cols,
            }
            for n, (name, key) in enumerate(subcategories)
        ],
        schemas.PRODUCT: [generator.product(f"P{number}") for number in range(12)],
        schemas.CUSTOMER: [generator.customer(f"C{number}") for number in range(20)],
        schemas.ORDER: [
            generator.order(_make_order_id(number)) for number in range(42)
        ],
        schemas.LINE: [generator.line(*key) for key in line_keys],
        schemas.RETURN: [
            generator.order_return(f"RET-{number}") for number in range(32)
        ],
        schemas.CHANGES: changes + changes[::5],
        schemas.UPLOADS: [
            row for file_id in range(1, 60) for row in generator.upload(file_id)
        ],
        schemas.FORMS: forms + forms[::5],
        schemas.QUESTIONS: [generator.question(number) for number in range(1, 240)],
        schemas.LOAD_HISTORY: [
            {
                "run_id": n,
                "status": status,
                "run_timestamp": time,
                "records_extracted": n or None,
            }
            for n, (status, time) in enumerate(runs)
        ],
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables
