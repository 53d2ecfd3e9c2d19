from __future__ import annotations

import datetime as dt
import uuid

import payload_rows as pr
from pyspark.sql import functions as F

from listing_analytics.sources import compaction, store


def test_small_files_of_each_day_are_merged(spark, tmp_path):
    hours = [pr.t(0, day=1) + dt.timedelta(hours=h) for h in range(30)]
    rows = [(ts, 1000 * h + a, a % 7, None if a % 50 == 0 else a * h, 100 + a) for h, ts in enumerate(hours) for a in range(600)]
    listings = store.with_date(pr.history(spark, rows))
    path = f"{tmp_path}/listings"
    for ts in (hours[0], hours[1], hours[2], hours[3], hours[29]):  # what hourly runs leave: a file for each snapshot
        listings.where(F.col("snapshot_timestamp") == F.lit(ts)).coalesce(1).write.mode("append").partitionBy(store.DATE_COL).parquet(path)
    name = f"listings_{uuid.uuid4().hex[:8]}"
    compaction.register_days(spark, name, path)
    wanted = sorted(map(str, spark.table(name).collect()))
    sizes = [r.bytes for r in compaction.day_files(spark, name).collect()]
    assert len(sizes) == 5
    target = int(max(sizes) * 2.5)
    planned = spark.table(name)
    paths = None
    for _ in range(2):  # the second run leaves everything as it is
        compaction.compact_days(spark, name, target)
        files = compaction.day_files(spark, name).collect()
        assert sorted(map(str, spark.table(name).collect())) == wanted
        assert all(r.bytes <= 2 * target for r in files)
        assert max(sum(r.bytes < target / 2 for r in files if r[0] == day) for day in {r[0] for r in files}) <= 1
        assert len([r for r in files if r[0] == dt.date(2026, 7, 1)]) == 1
        assert paths in (None, {r.path for r in files})
        paths = {r.path for r in files}
    # A query planned before the merge still reads every row once.
    assert sorted(map(str, planned.collect())) == wanted
