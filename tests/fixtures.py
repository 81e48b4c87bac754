"""Small hand-made transaction tables (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

SCHEMA = "customer_id string, tranx_date timestamp_ntz, gross_amount double, quantity double"
MAPPING = {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount", "quantity": "orders"}


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


FIVE_CUSTOMERS = [
    ("A", ts("2023-12-22 00:00:00"), 999.0, 9.0),
    ("A", ts("2024-01-01 00:00:00"), 100.0, 1.0),
    ("A", ts("2024-01-10 00:00:00"), 100.0, 1.0),
    ("A", ts("2024-01-20 00:00:00"), 100.0, 1.0),
    ("A", ts("2024-01-20 15:00:00"), 100.0, 1.0),
    ("A", ts("2024-01-31 00:00:00"), 100.0, 1.0),
    ("B", ts("2024-01-05 00:00:00"), 50.0, 2.0),
    ("B", ts("2024-01-10 00:00:00"), 50.0, 2.0),
    ("B", ts("2024-01-15 00:00:00"), 50.0, 2.0),
    ("B", ts("2024-01-25 00:00:00"), 50.0, 2.0),
    ("C", ts("2024-01-02 00:00:00"), 100.0, 1.0),
    ("C", ts("2024-01-11 00:00:00"), 150.0, 1.0),
    ("C", ts("2024-01-21 00:00:00"), -100.0, -1.0),
    ("D", ts("2024-01-03 00:00:00"), 400.0, 4.0),
    ("D", ts("2024-01-06 00:00:00"), None, None),
    ("E", ts("2024-01-12 00:00:00"), 10.0, 1.0),
    ("E", ts("2024-01-31 09:00:00"), 70.0, 1.0),
    ("E", None, 5.0, 1.0),
    ("G", ts("2023-11-01 00:00:00"), 20.0, 1.0),
]
