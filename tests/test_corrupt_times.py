"""One corrupt time in a log doesn't end a job or spoil the other lines."""

import pytest

from cellscope.operators import concurrency as cc
from cellscope.operators import enrich
from cellscope.plans import jobs

START = 1_345_392_000  # seconds


def line(start, end, imsi):
    """A made-up log line inside the site box."""
    fields = [str(start), str(end), "57100000001", imsi, *["x"] * 21, "120.09", "30.31"]
    return ("log", len(imsi), "\t".join(fields))


@pytest.mark.parametrize(
    "corrupt",
    [(START, START * 1000), (START * 10**6, START * 10**6 + 5), (START, START * 10**6), (-(10**13), START)],
    ids=["end in milliseconds", "both in microseconds", "end in microseconds", "start long before the calendar"],
)
def test_unplaceable_line_is_skipped(spark, corrupt):
    lines = spark.createDataFrame([line(START, START + 25, "1"), line(*corrupt, "22")], "path string, line_no long, line string")
    rows = jobs.concurrency_from_lines(lines).collect()
    assert [(r.hour, r.user_slots) for r in rows] == [(0, 3)]


def test_year_long_session_is_expanded_or_named(spark, conn_rows):
    year = 366 * 86_400_000
    sessions = conn_rows([{"start_ms": 0, "end_ms": year - 1, "station_id": "a", "imsi": "u"}])
    hours = cc.hourly_load_of_sessions(sessions)
    assert hours.count() == 366 * 24 and {r.user_slots for r in hours.select("user_slots").distinct().collect()} == {360}
    assert cc.session_slots(sessions).count() == year // 10_000
    with pytest.raises(Exception, match="station a, subscriber u, start 0"):
        cc.hourly_load_of_sessions(sessions, max_duration_ms=86_400_000).collect()


def test_time_without_a_day_has_no_local_fields(spark, conn_rows):
    rows = enrich.with_local_time(conn_rows([{"start_ms": START * 1000}, {"start_ms": START * 10**9}, {"start_ms": -(2**62)}])).collect()
    assert [(r.day is None, r.hour, r.minute) for r in rows] == [(False, 0, 0), (True, None, None), (True, None, None)]
