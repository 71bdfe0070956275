"""Raw and processed zones: exact round trips and partition-scoped replacement."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirelake.operators import cleaning
from hirelake.plans import batch
from hirelake.plans import tables as TB
from hirelake.sources import lake
from tests.rows import raw_frame, record


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_raw_zone_round_trip_and_relanding(spark, sf_small, workdir):
    raw = TB.raw_postings(spark, sf_small)
    path = os.path.join(workdir, "raw")
    lake.write_raw_zone(raw, path)
    back = lake.read_raw_zone(spark, path)
    landed = _rows(back)
    others = back.filter(F.col("batch_id") != raw.select("batch_id").orderBy("batch_id").first()[0]).count()
    assert landed == _rows(lake.raw_zone_rows(raw))
    one_batch = raw.select("batch_id").orderBy("batch_id").first()[0]
    again = raw.filter(F.col("batch_id") == one_batch)
    lake.write_raw_zone(again, path)                  # the batch lands again
    assert _rows(lake.read_raw_zone(spark, path)) == _rows(lake.raw_zone_rows(raw))
    changed = again.filter(F.col("record_pos") == 0)  # a smaller landing replaces only that batch
    lake.write_raw_zone(changed, path)
    after = lake.read_raw_zone(spark, path)
    assert after.filter(F.col("batch_id") == one_batch).count() == 1
    assert after.filter(F.col("batch_id") != one_batch).count() == others


def _batches(spark, numbers):
    return raw_frame(spark, [record(b, pos) for b in numbers for pos in range(3)])


def test_batches_of_a_new_raw_zone_are_shared_among_tasks(spark, workdir):
    path = os.path.join(workdir, "raw")
    lake.write_raw_zone(_batches(spark, range(12)), path)
    files = [os.path.basename(f) for f in lake.read_raw_zone(spark, path).inputFiles()]
    assert len(files) == 12
    assert len({f.split("-")[1] for f in files}) > 1  # part-<task>-...


def test_raw_zone_made_by_another_run_meanwhile_is_kept(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "raw")
    lake.write_raw_zone(_batches(spark, [1, 2]), path)
    monkeypatch.setattr(lake, "path_exists", lambda *_: False)  # as seen before the other run ended
    lake.write_raw_zone(_batches(spark, [2, 3]), path)
    assert _rows(lake.read_raw_zone(spark, path)) == _rows(lake.raw_zone_rows(_batches(spark, [1, 2, 3])))
    assert os.listdir(workdir) == ["raw"]


def test_processed_zone_replaces_touched_category_days(spark, sf_small, workdir):
    raw = TB.raw_postings(spark, sf_small)
    path = os.path.join(workdir, "processed")
    lake.write_processed_zone(raw, path)
    full = lake.read_processed_zone(spark, path)
    before = _rows(full)
    assert len(before) == cleaning.distinct_records(raw).count()
    first = full.select("job_category", "ingest_date").orderBy("job_category", "ingest_date").first()
    day = raw.filter((F.col("job_category") == first[0]) & (F.to_date("batch_ts") == F.lit(first[1])))
    lake.write_processed_zone(day, path)
    assert _rows(lake.read_processed_zone(spark, path)) == before


def test_pages_of_a_day_share_a_folder_and_replace_only_themselves(spark, sf_small, workdir):
    zone = batch.extract_pages_to_raw_zone(spark, sf_small)
    assert zone.count() > 0 and not any("batch_id=" in f for f in zone.inputFiles())
    path, before = os.path.join(workdir, "pages"), _rows(zone)
    raw = zone.withColumn("landed_at", F.col("batch_ts"))
    lake.write_page_zone(raw, path)
    page = raw.orderBy("batch_id").limit(1)
    lake.write_page_zone(page.withColumn("skills", F.lit("changed")), path)
    after = _rows(lake.read_raw_zone(spark, path))
    assert len(after) == len(before) and len(set(after) - set(before)) == 1
