"""Three small shop datasets for tests. All data is synthetic, including the malformed text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

INF, NAN = float("inf"), float("nan")

EXAMPLE_PRODUCTS = {
    1: ("Banana", 1, 1, 1.00),
    2: ("Bag of Organic Bananas", 1, 1, 2.50),
    3: ("Organic Strawberries", 1, 1, 4.00),
    4: ("Organic Whole Milk", 2, 2, 3.00),
    5: ("Plain Greek Yogurt", 3, 2, 2.00),
    6: ("Original Potato Chips", 4, 3, 3.50),
    7: ("Soda", 5, 4, None),
    8: ("Pretzels, Salted", 4, 3, 1.50),
    9: ("Sparkling Water", 5, 4, 1.25),
}
# Each entry is (order header, product IDs).
EXAMPLE_ORDERS = [
    ((1, 1, 1, 0, 9, None), [1, 3, 4]),
    ((2, 1, 2, 0, 10, 7.0), [1, 3, 4, 5]),
    ((3, 1, 3, 3, 9, 3.0), [1, 3]),
    ((4, 1, 4, 3, 18, 14.0), [1, 2]),
    ((5, 2, 1, 6, 14, None), [1, 2, 4]),
    ((6, 2, 2, 1, 14, 30.0), [4, 5]),
    ((7, 2, 3, 4, 20, 10.0), [6, 7]),
    ((8, 3, 1, 5, 21, None), [6, 8]),
    ((9, 3, 2, 3, 21, 5.0), [3, 5]),
    ((10, 4, 1, 0, 9, None), [7]),
]

EDGE_CASE_NAMES = [
    "Plum",
    "Net of Plums",
    "Oat Milk",
    "oat milk",
    " Oat Milk ",
    "Crème Fraîche",
    "Crème Fraîche",
    "Rye, Seeded",
    "Cook's 6\" Tart",
    "Back\\slash [.*]",
    "Two\nLines",
    "抹茶 Soda",
    "🌶 Chips",
    "Ａ Yogurt",
    "#1 100%_Juice",
    "null",
    "Very " * 60 + "Long Loaf",
    *(f"Filler {first}{second}" for first in "abcdef" for second in "uvwxyz"),
]


def corner_shop() -> dict[str, list]:
    """Build a ten-order dataset, small enough to compute expected results by hand."""
    order_lines, prior_purchases = [], set()
    for (order_id, user_id, *_), product_ids in EXAMPLE_ORDERS:
        for position, product_id in enumerate(product_ids, start=1):
            order_lines.append(
                (
                    order_id,
                    product_id,
                    position,
                    int((user_id, product_id) in prior_purchases),
                )
            )
            prior_purchases.add((user_id, product_id))
    return {
        "order_products": order_lines,
        "grocery_orders": [header for header, _ in EXAMPLE_ORDERS],
        "products": [
            (product_id, *row[:3]) for product_id, row in EXAMPLE_PRODUCTS.items()
        ],
        "product_prices": [
            (product_id, row[3])
            for product_id, row in EXAMPLE_PRODUCTS.items()
            if row[3]
        ],
        "aisles": list(
            enumerate(
                ["fresh fruits", "milk", "yogurt", "chips", "soft drinks"], start=1
            )
        ),
        "departments": list(
            enumerate(["produce", "dairy eggs", "snacks", "beverages"], start=1)
        ),
    }


def awkward_shop(seed: int = 7) -> dict[str, list]:
    """Build a dataset with nulls, NaNs, duplicates, orphaned foreign keys, ties and hot keys throughout."""
    rng = random.Random(seed)
    random_tables = {
        **_generate_history(rng),
        **_generate_carts(rng),
        **_generate_rule_files(rng),
    }
    scenarios = [
        (1,),
        (2, 333, 7, 150, 0, -1),
        (3, 333, 7, 150, 0, -1),
        (4, 2**31 - 1, None, 0, None, 2**31 - 1),
    ]
    return {
        **random_tables,
        "order_files": _generate_order_files(),
        "promo_scenarios": scenarios,
    }


def tiny_shop() -> dict[str, list]:
    """Build a minimal dataset with too few rows to fill top-N lists, constant metrics and some all-null columns."""
    rule = ("['Plum', 'Rye']", "['Tea']", 0.0, 1.0, 2.0)
    return {
        "order_products": [(1, 1), (1, 2), (2, None), (3, 3)],
        "grocery_orders": [(1, 1), (2, 2), (4, 3)],
        "products": [(1, "Plum", 1, 1), (2, "Rye"), (3, "Tea", None, 2)],
        "aisles": [(1, "fruit")],
        "departments": [(1, "produce"), (2, "beverages")],
        "carts": [(1, None, ["Rye", "Plum"]), (2, None, ["Plum"])],
        "saved_rules": [(1, *rule)],
        "segment_rule_files": [(1, "rules_segment_0.csv", *rule)],
        "order_files": [("orders.csv", 1, "order_id")],
        "promo_scenarios": [(1,)],
    }


def _maybe_corrupt(rng: random.Random, value, *replacements):
    return rng.choice(replacements or (None,)) if rng.random() < 0.08 else value


def _generate_history(rng: random.Random) -> dict[str, list]:
    names = [
        *EDGE_CASE_NAMES,
        "Plum",
        "Oat Milk",
        "Rye, Seeded",
        "",
        None,
        *(f"Rare {n}" for n in range(150)),
    ]
    product_ids = range(1, len(names) + 1)
    weights = [1 / (rank + 2) if rank < 60 else 0.0004 for rank in range(len(names))]
    order_lines = []
    for order_id in range(-3, 2600):
        basket = rng.choices(product_ids, weights, k=rng.randint(1, 4))
        if rng.random() < 0.25:
            basket += rng.sample(
                rng.choice([range(6, 12), range(11, 17), range(20, 25), range(30, 33)]),
                3,
            )
        for position, product_id in enumerate(basket, start=1):
            product_id = _maybe_corrupt(rng, product_id, None, 999)
            line = (
                order_id,
                product_id,
                _maybe_corrupt(rng, position),
                _maybe_corrupt(rng, rng.randint(0, 1)),
            )
            order_lines += [line] * _maybe_corrupt(rng, 1, 2)
    order_lines += [
        (5, rng.choice(product_ids[:120]), 1, 1) for _ in range(len(order_lines) // 2)
    ]
    rng.shuffle(order_lines)
    orders = [
        (
            order_id,
            _maybe_corrupt(
                rng, 1 if order_id % 3 == 0 else rng.randint(2, 20) * rng.randint(1, 12)
            ),
            _maybe_corrupt(rng, rng.randint(1, 9)),
            _maybe_corrupt(rng, rng.randint(0, 6), None, 9),
            _maybe_corrupt(rng, rng.randint(0, 23), None, -1),
            _maybe_corrupt(rng, float(rng.randint(0, 30)), None, NAN, 2.5),
        )
        for order_id in range(2650)
        if order_id % 41 != 7
    ]
    return {
        "order_products": order_lines,
        "grocery_orders": [*orders, (9001, 9001, None, None, None, None)],
        "products": [
            (
                product_id,
                name,
                _maybe_corrupt(rng, product_id % 5, None, 77),
                _maybe_corrupt(rng, product_id % 6, None, 77),
            )
            for product_id, name in zip(product_ids, names)
        ],
        "product_prices": [
            (
                product_id,
                _maybe_corrupt(
                    rng, rng.choice([0.99, 1.15, 2.0, 2.0, 7.35]), None, NAN, 0.0, 480.0
                ),
            )
            for product_id in [*product_ids[1:], 999]
        ],
        "aisles": list(enumerate(["fruit", "Fruit", "fruit", None, "tins, jars"])),
        "departments": list(
            enumerate(["Fresh PRODUCE", "frozen seafood", "", None, "gifts", "gifts"])
        ),
    }


def _generate_carts(rng: random.Random) -> dict[str, list]:
    def generate_timestamp():
        start = datetime(2025, 3, 3, tzinfo=timezone.utc)
        return _maybe_corrupt(
            rng,
            start
            + timedelta(hours=rng.randint(0, 71), microseconds=rng.randint(-1, 1)),
        )

    def maybe_add_typo(name: str) -> str:
        index = rng.randrange(len(name))
        return rng.choice(
            [
                name,
                name.upper(),
                name[:index] + name[index + 1 :],
                name[:index],
                f" {name}\t",
            ]
        )

    base_carts = [
        rng.choices(EDGE_CASE_NAMES + ["Rare 3", "Rare 4"], k=rng.randint(1, 5))
        for _ in range(150)
    ]
    carts = [
        [_maybe_corrupt(rng, name, None, "e", "r", "unknown", "") for name in cart]
        for cart in base_carts
    ]
    carts += [
        None,
        [],
        [None],
        [""],
        ["Rare 3"],
        ["filler", "rare"],
        list("aeiou"),
        EDGE_CASE_NAMES,
    ]
    carts = [
        (cart_id, generate_timestamp(), items) for cart_id, items in enumerate(carts)
    ]
    texts = [",".join(map(maybe_add_typo, cart)) for cart in base_carts] + [
        None,
        "",
        " , ,",
        "milk",
        "e",
        ".*",
        "x" * 2500,
    ]
    typed_carts = [
        (cart_id, generate_timestamp(), text, rng.choice([None, 0, -2, 1, 3, 40]))
        for cart_id, text in enumerate(texts)
    ]
    return {
        "carts": carts + carts[:1] * 80 + carts[5:15],
        "typed_carts": typed_carts + typed_carts[:1] * 80 + typed_carts[5:15],
    }


def _generate_rule_files(rng: random.Random) -> dict[str, list]:
    def generate_itemset_text(size: int) -> str:
        def quote_name(name: str) -> str:
            quote = rng.choice("'\"")
            return (
                quote + name.replace("\\", "\\\\").replace(quote, "\\" + quote) + quote
            )

        names = rng.choice([", ", ",", " ,  "]).join(
            map(quote_name, rng.choices(EDGE_CASE_NAMES[:17], k=size))
        )
        text = rng.choice(["frozenset({%s})", "[%s]", " [ %s ] "]) % names
        return _maybe_corrupt(
            rng,
            text,
            None,
            "",
            "[]",
            "frozenset()",
            "Plum",
            text[:-3],
            f"[{names},]",
            text + "\n",
        )

    def generate_metric(*common_values: float):
        return _maybe_corrupt(
            rng, rng.choice([*common_values, rng.random()]), None, NAN, INF
        )

    def generate_rule() -> tuple:
        consequents = (
            "['Plum']"
            if rng.random() < 0.4
            else generate_itemset_text(rng.randint(1, 2))
        )
        core_metrics = (
            generate_metric(0.01, 0.01, 0.02),
            generate_metric(0.2, 0.3, 0.6, 0.7, 1.0),
            generate_metric(1.2, 1.4, 1.8, 2.0, 30.5),
        )
        return (
            generate_itemset_text(rng.choice([1, 1, 2, 2, 3, 4, 30])),
            consequents,
            *core_metrics,
        )

    file_names = [
        f"rules_segment_{segment}.csv"
        for segment in ("0", "0", "1", "10", "late night", "", "a.csv")
    ]
    invalid_file_names = [
        "rules_segment_1.csv.bak",
        "Rules_Segment_2.csv",
        "old_rules_segment_0.csv",
        "rules_segment_3.csv\n",
    ]
    shared_rules = [generate_rule() for _ in range(60)]
    return {
        "saved_rules": [
            (
                rule_id,
                *generate_rule(),
                generate_metric(-0.1, 0.0),
                generate_metric(INF, 1.5),
                generate_metric(0.1),
                generate_metric(0.5),
            )
            for rule_id in range(500)
        ],
        "segment_rule_files": [
            *(
                (
                    rule_id,
                    rng.choice(file_names + invalid_file_names),
                    *rng.choice(shared_rules),
                )
                for rule_id in range(300)
            ),
            (300, "rules_segment_broken.csv", "['cut", None),
        ],
    }


def _generate_order_files() -> list[tuple]:
    header = "order_id,user_id,order_number,order_dow,order_hour_of_day,days_since_prior_order"
    files = {
        "orders_1.csv": [
            header,
            "1,2,3,4,05,6.5",
            '"2","","1","0","0",""',
            "",
            header,
            "3,1,1,1,1",
            "3,1,1,1,1,1,1",
            ",1,1,1,1,1",
            ",x,1,1,1,1",
            "4, 1,1,1,1,1",
            "4,+1,1,1,1,1",
            "4,1,2147483648,1,1,1",
            "9223372036854775808,1,1,1,1,1",
            "-9223372036854775808,1,-2147483648,1,1,-0.25",
            "4,1,1.0,1,1,1",
            "4,1,1,1,1,1e3",
            "4,1,1,1,1,1.",
            "4,1,1,1,1,.5",
            "4,١,1,1,1,1",
            "4,1,1,1,1," + "9" * 400,
            "1,7,7,7,7,7",
            " ",
        ],
        "orders_2.csv": [
            'note,"order_id",order_dow',
            '"gate, ""B""",1,2',
            '"' + "long, " * 3000 + '",70000,',
            '"""",8,"1"""',
        ],
        "orders_0.csv": ["user_id,order_id", "99,1", "98,70001"],
        "orders_3.csv": ["Order_ID", "5", '""'],
    }
    lines = [
        (name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, start=1)
    ]
    return [*lines, ("headless.csv", 2, "1,2,3,4,5,6")]
