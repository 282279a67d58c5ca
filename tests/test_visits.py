import datetime as dt

from cartlake.schemas import RAW_COLUMNS, raw_schema
from cartlake.streaming import visits


def event(name, minute, customer="c1", arrived=0, kind="page_view"):
    """A made-up raw web event at some minute of a day."""
    stamps = [(dt.datetime(2024, 5, 1, 23) + dt.timedelta(minutes=m)).isoformat() for m in (minute, arrived)]
    row = dict.fromkeys(RAW_COLUMNS["clickstream"]) | {"event_id": name, "session_id": f"s-{name}", "customer_id": customer, "event_type": kind}
    return tuple((row | {"event_timestamp": stamps[0], "created_at": stamps[1]})[c] for c in RAW_COLUMNS["clickstream"])


def test_late_events_join_visits_and_corrections_move_them(spark, tmp_path):
    incoming, table, progress = (str(tmp_path / p) for p in ("incoming", "visits", "progress"))

    def arrive(*events):
        spark.createDataFrame(list(events), raw_schema("clickstream")).coalesce(1).write.mode("append").parquet(incoming)
        visits.follow_visits(spark, incoming, table, progress).awaitTermination()
        start = dt.datetime(2024, 5, 1, 23)
        return sorted((r.visitor_id, (r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.events, r.purchases, r.is_live)
                      for r in visits.read_visits(spark, table).collect())

    # A pause of exactly half an hour doesn't end a visit; a visitor without customer is a session.
    assert arrive(event("a", 0), event("b", 30), event("c", 90, kind="purchase"), event("d", 5, None)) == [
        ("c1", 0, 30, 2, 0, False), ("c1", 90, 90, 1, 1, True), ("s-d", 5, 5, 1, 0, False)]
    # A late event closes the gap, across midnight, and a repeated one changes nothing.
    assert arrive(event("e", 60), event("a", 0)) == [("c1", 0, 90, 4, 1, True), ("s-d", 5, 5, 1, 0, False)]
    # A later copy names the customer of an event: its old visitor has no visit left.
    assert arrive(event("d", 5, "c2", arrived=9)) == [("c1", 0, 90, 4, 1, True), ("c2", 5, 5, 1, 0, False)]
    # Nothing but the visitors touched is written again, and replaying a batch gives the same.
    before = sorted(visits.read_visits(spark, table).collect())
    visits.write_visits(spark, table, 2)
    assert sorted(visits.read_visits(spark, table).collect()) == before
