"""Written tables hold what the analyses return, and strict ingest stops at a bad line."""

from __future__ import annotations

import pytest

from clicktide.plans import behavior, ingest, late_data, requests, tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize(("write", "query"), [
    (tables.write_behavior_dedup, behavior.behavior_dedup),
    (tables.write_request_dedup, requests.request_dedup),
    (tables.write_late_requests, late_data.late_requests),
])
def test_written_table_holds_the_rows(spark, tiny_dir, tmp_path, write, query):
    path = str(tmp_path / "table")
    write(spark, tiny_dir, path)
    assert_same_rows(spark.read.parquet(path).drop("event_day"), query(spark, tiny_dir).toPandas())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark, tiny_dir, path)


@pytest.mark.parametrize(("write", "typed", "rejects"), [
    (ingest.write_behavior_ingest, ingest.behavior_ingest, ingest.behavior_rejects),
    (ingest.write_access_ingest, ingest.access_log_ingest, ingest.access_log_rejects),
])
def test_ingest_writes_typed_rows_and_quarantine(spark, tiny_dir, tmp_path, write, typed, rejects):
    write(spark, tiny_dir, str(tmp_path / "out"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/typed")), typed(spark, tiny_dir).toPandas())
    bad = rejects(spark, tiny_dir).toPandas()
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/quarantine")), bad)
    assert len(bad)
    with pytest.raises(Exception, match="rejected line"):
        write(spark, tiny_dir, str(tmp_path / "strict"), strict=True)
