"""Idempotent ingest, poll verdicts and header parsing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import payload_rows as pr
from listing_analytics.functions import timefmt
from listing_analytics.operators import ingest, payloads
from listing_analytics.sources import store

S1 = pr.t(1, 3, 11)
S2 = pr.t(2, 3, 10)


def fresh_store(spark, rows=()):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "listings")
    store.create_listing_store(pr.history(spark, list(rows)) if rows else pr.history(spark, [(S1, 999, 1, 1, 1)]).limit(0), path)
    return path


def stored(spark, path):
    return {
        (r.snapshot_timestamp, r.auction_id): (r.item_id, r.quantity, r.unit_price)
        for r in store.read_listings(spark, path).collect()
    }


def test_header_parsing(spark):
    df = spark.createDataFrame(
        [("Tue, 14 Jul 2026 00:03:11 GMT",), ("",), (None,), ("2026-07-14T00:03:11Z",), ("Tue, 4 jul 2026 00:03:11 GMT",)],
        "h string",
    ).withColumn("f", F.lit(pr.t(5)))
    got = df.select(timefmt.header_status("h"), timefmt.snapshot_time("h", "f")).collect()
    assert [tuple(r) for r in got] == [
        ("ok", pr.t(0, 3, 11).replace(tzinfo=None)),
        ("empty", pr.t(5).replace(tzinfo=None)),
        ("absent", pr.t(5).replace(tzinfo=None)),
        ("malformed", None),
        ("ok", pr.t(0, 3, 11, day=4).replace(tzinfo=None)),
    ]


def test_flatten_keeps_repeated_elements_and_positions(spark):
    doc = pr.document(1, pr.t(1, 10), pr.t(1, 11), pr.header(S1), [pr.auction(1, 1), pr.auction(1, 1), pr.auction(2, 9)])
    rows = payloads.payload_flatten(pr.payloads(spark, [doc, doc])).orderBy("pos").collect()
    assert [(r.pos, r.auction_id, r.item_id) for r in rows] == [(0, 1, 1), (1, 1, 1), (2, 2, 9)]


def test_conflicts_count_offers_and_versions(spark):
    docs = [
        pr.document(1, pr.t(1, 10), pr.t(1, 11), pr.header(S1), [pr.auction(1, 1, price=100), pr.auction(2, 1)]),
        pr.document(2, pr.t(1, 30), pr.t(1, 31), pr.header(S1), [pr.auction(1, 1, price=101)]),
        pr.document(3, pr.t(2, 30), pr.t(2, 31), pr.header(S2), [pr.auction(9, 2, qty=4)]),
    ]
    existing = pr.history(spark, [(S2, 9, 2, 5, 100)])
    out = {
        (r.auction_id): (r.n_offers, r.n_versions, r.in_table)
        for r in ingest.conflicting_listings(pr.payloads(spark, docs), pr.basket(spark), existing).collect()
    }
    assert out == {1: (2, 2, False), 9: (1, 2, True)}


def test_replayed_snapshots(spark):
    docs = [
        pr.document(i, pr.t(h, 10), pr.t(h, 11), pr.header(pr.t(h - 1 if h == 5 else h, 3)), [pr.auction(i, 1)])
        for i, h in enumerate([2, 3, 4, 5], start=1)
    ]
    out = payloads.replayed_snapshots(pr.payloads(spark, docs)).collect()
    assert [(r.snapshot_timestamp.hour, r.polls) for r in out] == [(4, 2)]


def test_rewritten_mart_keeps_no_old_day(spark):
    from listing_analytics.operators import mart

    path = os.path.join(tempfile.mkdtemp(prefix="mart-"), "mart")
    for day in (15, 16):
        rows = pr.history(spark, [(pr.t(1, day=day), 1, 1, 1, 100)])
        store.write_mart(mart.item_snapshot_mart(rows, pr.lookup(spark)), path)
    assert [r.snapshot_timestamp.day for r in store.read_mart(spark, path).collect()] == [16]


def test_seed_csv_keeps_names_as_written(spark):
    from listing_analytics.sources.seeds import read_item_lookup_csv

    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "item_lookup.csv")
    with open(path, "w") as f:
        f.write("item_id,item_name\n1,Deepreed\n1,DEEPREED \n2,Æthersalt\n")
    rows = sorted(tuple(r) for r in read_item_lookup_csv(spark, path).collect())
    assert rows == [(1, "DEEPREED "), (1, "Deepreed"), (2, "Æthersalt")]
