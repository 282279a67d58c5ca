import random

import pytest
from cartlake.schemas import RAW_COLUMNS, raw_schema
from cartlake.streaming import tables
from cartlake.streaming.upsert import compact, read_current, write_batch


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up feature rows: the label depends on x1 with noise.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        x1, x2 = rng.random(), rng.random()
        label = (x1 + 0.3 * rng.random()) > 0.7
        rows.append((f"C{i:05d}", x1, x2, rng.randint(0, 3), label))
    return spark.createDataFrame(rows, "customer_id string, x1 double, x2 double, k int, is_churned boolean")


def _events(spark, rows):
    cols = RAW_COLUMNS["clickstream"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema("clickstream"))


def test_latest_copy_wins_and_replays_change_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    # Made-up events: E1 first arrives late-stamped, then an older copy arrives afterwards.
    batches = [_events(spark, [
        {"event_id": "E1", "session_id": "S", "device_type": "mobile", "created_at": "2024-01-02T00:00:00"},
        {"event_id": "E2", "session_id": "S", "device_type": "tablet", "created_at": "2024-01-01T00:00:00"}]), _events(spark, [
        {"event_id": "E1", "session_id": "S", "device_type": "desktop", "created_at": "2024-01-01T00:00:00"},
        {"event_id": "E2", "session_id": "S", "device_type": "desktop", "created_at": "2024-01-03T00:00:00"},
        {"event_id": "E3", "session_id": "S", "created_at": "bad stamp"}])]

    def write(i):
        write_batch(batches[i], i, "clickstream", "created_at", tables.clickstream_typer, table)

    def state():
        return sorted((r.event_id, r.device_type) for r in read_current(spark, table).collect())

    expected = [("E1", "mobile"), ("E2", "desktop"), ("E3", None)]
    write(0)
    first = sorted(p.name for p in (tmp_path / "t" / "batches" / "batch=0").iterdir())
    write(1)
    assert state() == expected
    assert sorted(p.name for p in (tmp_path / "t" / "batches" / "batch=0").iterdir()) == first  # untouched
    # A crash may leave any part of the last batch; its replay must mend that.
    for part in (tmp_path / "t" / "batches" / "batch=1").glob("*part-*"):
        part.unlink()
    write(1)
    assert state() == expected
    # A compaction that never got to its marker is ignored.
    read_current(spark, table).limit(0).write.parquet(f"{table}/compacted/unfinished")
    assert state() == expected
    compact(spark, table)
    write(1)
    assert state() == expected


def test_stream_resumes_after_restart(spark, tmp_path):
    incoming, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    _events(spark, [{"event_id": "E1", "session_id": "S", "created_at": "2024-01-01T00:00:00"}]) \
        .write.mode("append").parquet(incoming)
    tables.ingest_clickstream(spark, incoming, table, ckpt).awaitTermination()
    _events(spark, [{"event_id": "E1", "session_id": "S", "browser": "x", "created_at": "2024-01-05T00:00:00"},
                    {"event_id": "E2", "session_id": "S", "created_at": "2024-01-05T00:00:00"}]) \
        .write.mode("append").parquet(incoming)
    tables.ingest_clickstream(spark, incoming, table, ckpt).awaitTermination()
    got = {r.event_id: r.browser for r in read_current(spark, table).collect()}
    assert got == {"E1": "x", "E2": None}
