"""Small landed-document tables built by tests.

All documents, ids and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from listing_analytics.schemas import BASKET, LISTING, LOOKUP, PAYLOAD

UTC = dt.timezone.utc


def t(h, m=0, s=0, day=14):
    return dt.datetime(2026, 7, day, h, m, s, tzinfo=UTC)


def header(ts: dt.datetime) -> str:
    return ts.strftime("%a, %d %b %Y %H:%M:%S GMT")


def auction(aid, item, qty=1, price=100, time_left="LONG"):
    return (aid, None if item is None else (item,), qty, price, time_left)


def document(payload_id, fetched, landed, last_modified, auctions):
    return (payload_id, last_modified, fetched, landed, auctions)


def payloads(spark, docs):
    return spark.createDataFrame(docs, PAYLOAD)


def basket(spark, ids=(1, 2)):
    return spark.createDataFrame([(i,) for i in ids], BASKET)


def lookup(spark, rows=((1, "One"), (2, "Two"))):
    return spark.createDataFrame(list(rows), LOOKUP)


def history(spark, rows):
    """Stored listing rows (snapshot, auction_id, item_id, quantity, unit_price)."""
    full = [(i + 1, ts, aid, item, q, p, ts) for i, (ts, aid, item, q, p) in enumerate(rows)]
    return spark.createDataFrame(full, LISTING)
