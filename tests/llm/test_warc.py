from __future__ import annotations

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from listing_analytics.llm.warc import archived_pages, plan_records, read_archives, write_archives
from listing_analytics.session import new_work_dir


def pages(spark):
    rng = random.Random(2)
    long = "<p>" + "ü" * 600
    # Payloads that hold gzip magic and record headers must not be taken for records.
    magic = "\x1f\x08" + "WARC/1.1\r\n\r\n" + "".join(chr(rng.randrange(32, 0x2FF)) for _ in range(60_000))
    rows = [(1, "http://a b/\r\nX: y", long), (5, None, long), (3, "u", long), (4, "u", "short"), (6, "u", "short")]
    rows += [(7, "u", None), (8, "u", ""), (9, "u", magic), (None, "u", long), (5, None, long)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize("split", [64, 5000, 1 << 25])
def test_archives_round_trip_whatever_the_splits(spark, split):
    source = pages(spark)
    archives = write_archives(plan_records(source).coalesce(2), new_work_dir(spark, "archives"))
    got = sorted(
        ((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read_archives(archives, split).collect()), key=str
    )
    want = []
    for page_id, _, html in source.collect():
        payload = (html or "").encode()
        to = 5 if page_id in (1, 3) else None
        want.append((page_id, "revisit" if to else "response", to, len(payload), hashlib.sha1(payload).hexdigest()))
    assert got == sorted(want, key=str)
    stored = read_archives(archives, split).where("record_type = 'response'").withColumn("again", F.sha1("payload"))
    assert stored.where("again <> payload_digest").count() == 0


def test_archives_are_plain_gzip(spark):
    archives = write_archives(plan_records(pages(spark)).coalesce(1), new_work_dir(spark, "archives"))
    path = archives.first().path.removeprefix("file:")
    assert gzip.open(path).read().count(b"WARC/1.1\r\nWARC-Type: ") == 10


def test_no_pages(spark):
    archives = write_archives(plan_records(pages(spark).limit(0)), new_work_dir(spark, "archives"))
    assert read_archives(archives).count() == 0


def test_splits_are_read_by_many_tasks_and_large_ids_survive(spark):
    first = 2**53 + 1
    rows = [(first + i, f"u{i}", "same " * 300 if i < 3 else f"{i} " * 2000) for i in range(40)] + [(None, "u", "")]
    records = plan_records(spark.createDataFrame(rows, "page_id long, url string, html string")).coalesce(1)
    archives = write_archives(records, new_work_dir(spark, "archives"))
    read = read_archives(archives, 100)
    tasks = read.select("page_id", "refers_to", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in tasks if r.page_id) == [first + i for i in range(40)]
    assert {r.page_id: r.refers_to for r in tasks if r.refers_to} == {first: first + 2, first + 1: first + 2}
    assert len({r.task for r in tasks}) > 20


def test_pages_of_a_folder(spark, tmp_path):
    pages(spark).write.parquet(f"{tmp_path}/pages.parquet")
    rows = archived_pages(spark, str(tmp_path)).collect()
    want = {(p, hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for p, _, h in pages(spark).collect()}
    assert len(rows) == 10 and {(r.page_id, r.payload_digest, r.payload_bytes) for r in rows} == want
