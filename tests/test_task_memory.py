"""What one task keeps in memory doesn't grow with the table."""

from __future__ import annotations

import glob

import payload_rows as pr
import pyarrow.parquet as pq
from listing_analytics import session
from listing_analytics.operators import ingest, payloads
from listing_analytics.sources.tables import Tables


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def two_polls(spark):
    docs = [pr.document(i, pr.t(i), pr.t(i, 1), pr.header(pr.t(1)), [pr.auction(1, 1), pr.auction(2, 2)]) for i in (1, 2)]
    return pr.payloads(spark, docs)


def test_documents_are_read_row_by_row(spark, tmp_path):
    two_polls(spark).write.parquet(f"{tmp_path}/documents")
    session.configure(spark)
    scan = [x for x in plan(spark.read.parquet(f"{tmp_path}/documents")) if "FileScan" in x]
    assert len(scan) == 1 and "Batched: false" in scan[0]


def test_tasks_get_small_parts_of_a_shuffle(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("16m", "16777216b")


def test_tasks_get_small_parts_of_a_file(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") in ("16m", "16777216b")


def test_offers_are_dealt_by_key_before_they_are_reduced(spark):
    offers = ingest.basket_offers(two_polls(spark), pr.basket(spark))
    lines = plan(ingest.first_offers(offers))
    dealt = next(i for i, x in enumerate(lines) if "Exchange hashpartitioning(snapshot_timestamp" in x)
    assert "Aggregate" not in lines[dealt + 1]


def test_conflicts_need_each_offer_once(spark):
    stored = pr.history(spark, [(pr.t(1), 1, 1, 1, 100), (pr.t(1), 2, 2, 1, 99)])
    found = ingest.conflicting_listings(two_polls(spark), pr.basket(spark), stored)
    assert not any("Expand" in x for x in plan(found))
    rows = {r.auction_id: (r.n_offers, r.n_versions, r.in_table) for r in found.collect()}
    assert rows == {1: (2, 1, True), 2: (2, 2, True)}


def test_summary_needs_each_listing_once(spark):
    summary = ingest.ingest_summary(two_polls(spark).union(two_polls(spark)), pr.basket(spark))
    assert not any("Expand" in x for x in plan(summary))
    assert [(r.n_rows, r.n_items) for r in summary.collect()] == [(2, 2), (2, 2)]


def test_tables_of_documents_are_read_through_small_buffers(spark, tmp_path):
    two_polls(spark).write.parquet(f"{tmp_path}/poll_payloads.parquet")
    options = Tables(spark, str(tmp_path)).poll_payloads._jdf.queryExecution().analyzed().relation().options()
    assert options.get("parquet.hadoop.vectored.io.enabled").get() == "false"
