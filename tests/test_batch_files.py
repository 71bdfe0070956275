"""Legacy batch files: one to three encodings, odd bodies, and reading files."""

from __future__ import annotations

import json
import os

from hirelake.sources import batch_files as BF

PATH = "raw/jobs/data/2024/04/08/data_20240408T093000.json"
RECORDS = [{"details": '{"job_title": "A"}', "hirer_infos": '{"error": "x"}', "job_insights": "{}",
            "skills": '{"skills": []}', "specific_description": None},
           {"details": None}]


def _frame(spark, bodies):
    return spark.createDataFrame([(f"raw/jobs/data/2024/04/0{i + 1}/data_2024040{i + 1}T093000.json", b)
                                  for i, b in enumerate(bodies)], "file_path string, body string")


def test_layers_and_rejects(spark):
    once = json.dumps(RECORDS, indent=2)
    twice = json.dumps(once)
    thrice = json.dumps(twice)
    bodies = [once, twice, thrice, json.dumps(thrice), "[]", "garbage{", once[:-3], '{"a": 1}']
    records, rejects, outcomes = BF.decode_batch_files(_frame(spark, bodies))
    out = {r["file_path"].split("/")[5]: (r["layers"], r["elements"], r["reason"]) for r in outcomes.collect()}
    assert [out[f"0{i + 1}"] for i in range(8)] == [
        (1, 2, None), (2, 2, None), (3, 2, None), (None, 0, "not_array"), (1, 0, None),
        (None, 0, "malformed_json"), (None, 0, "malformed_json"), (None, 0, "not_array")]
    assert rejects.count() == 4
    rows = records.orderBy("file_path", "record_pos").collect()
    assert len(rows) == 6
    first = rows[0]
    assert first["record_pos"] == 0 and first["job_category"] == "data"
    assert str(first["capture_ts"]) == "2024-04-01 09:30:00"
    assert first["details"] == '{"job_title": "A"}' and first["specific_description"] is None
    assert rows[1]["details"] is None and rows[1]["skills"] is None


def test_folder_names_are_read_as_written(spark, workdir):
    names = ["data engineer", "développeur", "c++", "100%25"]
    for name in names:
        target = os.path.join(workdir, f"raw/jobs/{name}/2024/04/08")
        os.makedirs(target)
        with open(os.path.join(target, f"{name}_20240408T093000.json"), "w") as fh:
            fh.write(json.dumps(RECORDS))
    records, _, _ = BF.decode_batch_files(BF.read_batch_files(spark, workdir))
    assert {r["job_category"] for r in records.collect()} == set(names)


def test_read_whole_files(spark, workdir):
    target = os.path.join(workdir, os.path.dirname(PATH))
    os.makedirs(target)
    with open(os.path.join(workdir, PATH), "w") as fh:
        fh.write(json.dumps(json.dumps(RECORDS, indent=4)))
    files = BF.read_batch_files(spark, workdir)
    assert files.first()["file_path"] == PATH
    records, _, outcomes = BF.decode_batch_files(files)
    assert outcomes.first()["layers"] == 2 and records.count() == 2
