"""Generate a small shop dataset dense in edge cases. All names, addresses and malformed values are synthetic.

Values are drawn from short lists, so ties, duplicates, null keys and boundary values occur often. The keys are skewed:
one customer and one product each account for about a third of the orders.
"""

import random
from datetime import date, datetime, timedelta, timezone

from ordermill import schemas

CUSTOMER_IDS = [str(number) for number in range(90, 130)] + [
    None,
    "NULL",
    " ",
    " 97",
    "97.0",
]
PRODUCTS = [f"Lamp {letter}" for letter in "ABCDEFGHIJ"] + [
    None,
    "n/a",
    " ",
    "lamp a",
    'Rug, "big"\nblue',
    "Café Ø",
]
NAMES = [
    "Kraal Co",
    " kraal co\u3000",
    "Émile",
    "E\u0301mile",
    "emile",
    "Zoë J.",
    "a\\b",
    "Ada\nLin",
    " None ",
    "\t",
    None,
]
EMAILS = [
    "a@b",
    " A@Example.test\xa0",
    "a@example.test",
    "b@example.test",
    "nobody",
    " NULL ",
    "",
    " ",
    None,
]
REGIONS = [
    "North",
    "North",
    " North\u2003",
    "north",
    "Île Sud",
    "West Coast",
    "Unknown",
    " nan ",
    " NA ",
    "NA",
    " ",
    None,
]
AMOUNTS = [
    "10",
    "10.00",
    "20.01",
    "19.9",
    " 5. ",
    ".5",
    "+1E2",
    "-5",
    "0",
    "400.2",
    "1.005",
    "99999.99",
    "99999.98",
]
INVALID_AMOUNTS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "$9.50",
    "9,50",
    "0x10",
    "١٢",
    " ",
]
STATUSES = ["completed"] * 6 + [
    " Done\t",
    "COMPLETE",
    "pending",
    "In Progress",
    "canceled",
    "Refund",
    "lost",
    " ",
    None,
]
INVALID_DATES = [
    None,
    "N/A",
    " ",
    "2024-02-30",
    "31/11/2024",
    "13-01-2024",
    "0000-01-01",
    "1/2/24",
    "2024-01-02 10:00",
]

_FIRST_DAY = date(2023, 1, 1)
_FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of the raw exports and the feeds, keyed by table name."""
    rng = random.Random(seed)

    def make_date_string(day: date) -> str | None:
        variants = [day.isoformat()] * 4 + [
            f"{day.day}/{day.month}/{day.year}",
            f"\xa0{day:%m-%d-%Y} ",
            f" {day}\n",
        ]
        return (
            rng.choice(INVALID_DATES) if rng.random() < 0.08 else rng.choice(variants)
        )

    def make_order(order_ids: range, day: date) -> tuple:
        return (
            (
                rng.choice([None, " ", "null"])
                if rng.random() < 0.1
                else str(rng.choice(order_ids))
            ),
            "89" if rng.random() < 0.33 else rng.choice([*CUSTOMER_IDS, "404"]),
            "Lamp A" if rng.random() < 0.3 else rng.choice(PRODUCTS),
            rng.choice(INVALID_AMOUNTS if rng.random() < 0.15 else AMOUNTS),
            make_date_string(day),
            rng.choice(STATUSES),
        )

    def make_customer(customer_ids: list, day: date) -> tuple:
        return (
            *(rng.choice(values) for values in (customer_ids, NAMES, EMAILS, REGIONS)),
            make_date_string(day),
        )

    def make_feed(num_messages: int, make_payload) -> list[tuple]:
        messages = []
        for message_id in rng.sample(range(10 * num_messages), num_messages):
            sent_at = _FEED_START + timedelta(
                hours=84 * rng.randrange(40), microseconds=rng.choice([0, 0, 1, -1])
            )
            messages.append((message_id, sent_at, *make_payload(sent_at.date())))
        messages += rng.choices(messages, k=num_messages // 5)
        rng.shuffle(messages)
        return messages

    # 13-day steps with an occasional one-day offset make gaps of exactly 90, 91 and 92 days common.
    days = [
        _FIRST_DAY + timedelta(days=13 * step + offset)
        for step in range(56)
        if not 20 < step < 28
        for offset in (0, 0, 1)
    ]
    orders = [make_order(range(600), rng.choice(days)) for _ in range(700)]
    customers = [
        make_customer(["89", *CUSTOMER_IDS], rng.choice(days[:30:6]))
        for _ in range(130)
    ]
    products = [
        (
            rng.choice(["1", "2", "3", None]),
            name,
            rng.choice(["Light", "Light", "light", "Home ", "NA"]),
            price,
        )
        for name in [*PRODUCTS[:9], "Lamp A", "Lamp B", None, "nan", "Café Ø", "Unsold"]
        for price in [rng.choice(["9.5", " 20 ", "0", "ask", None])]
    ]
    feed_customer_ids = ["89"] * 15 + CUSTOMER_IDS + ["404", "500", "501"]
    return {
        "raw_orders": orders + orders[:40] + [tuple(schemas.RAW_ORDERS.names)] * 2,
        "raw_customers": customers
        + customers[:10]
        + [tuple(schemas.RAW_CUSTOMERS.names)] * 2,
        "raw_products": products + products[:2],
        "order_feed": make_feed(
            400,
            lambda day: make_order(
                range(540, 660), day - timedelta(days=rng.choice([0, 0, 0, 200]))
            ),
        ),
        "customer_feed": make_feed(
            150,
            lambda day: make_customer(
                feed_customer_ids, rng.choice([day, day, days[0]])
            ),
        ),
    }
