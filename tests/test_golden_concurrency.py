"""Hand-derived concurrency cases: sampling, overlap, hour and midnight crossings, the box edge."""

import datetime

import pytest

from cellscope.operators import concurrency as cc

T0 = 1345478400  # 2012-08-21 00:00:00 at UTC+8, in epoch seconds
A = (120.0882, 30.3012)  # south-west corner of the site box
B = (120.0985, 30.3202)  # north-east corner
C = (120.0986, 30.31)  # just east of the box


def _session(start, end, place, station, user, log_set="SET0821"):
    return {
        "start_ms": int(round((T0 + start) * 1000)),
        "end_ms": None if end is None else int(round((T0 + end) * 1000)),
        "station_id": station,
        "imsi": user,
        "lon": place[0],
        "lat": place[1],
        "log_set": log_set,
    }


CASES = [
    _session(1.5, 25.5, A, "A", "u1"),  # slots 0, 1, 2
    _session(12.5, 14.5, A, "A", "u1"),  # same subscriber, counts once
    _session(15.5, 31.5, A, "A", "u2"),  # overlaps u1
    _session(8.75, 10.25, A, "A", "u3"),  # sub-second tail misses slot 1
    _session(3595.5, 3605.5, B, "B", "u1"),  # crosses an hour
    _session(50.5, 40.5, B, "B", "u2"),  # ends before it starts
    _session(100.5, 100.5, B, "B", "u2"),  # zero length
    _session(86395.5, 86401.5, B, "B", "u3"),  # crosses midnight
    _session(1.5, 25.5, C, "C", "u4"),  # outside the box
    _session(5.0, None, A, "A", "u5"),  # no end time
    {**_session(5.0, 9.0, A, "A", "u6"), "imsi": None},  # no subscriber
    {**_session(5.0, 9.0, A, "A", "u7"), "lat": None},  # no position
]

D21, D22 = datetime.date(2012, 8, 21), datetime.date(2012, 8, 22)


def _hourly(spark_df):
    return sorted(tuple(r) for r in spark_df.collect())


def test_sampled_slots_of_each_session(conn_rows):
    log = conn_rows(CASES)
    slots = cc.session_slots(cc.region_sessions(log))
    got = sorted((r.station_id, r.imsi, r.slot - T0 // 10) for r in slots.collect())
    assert got == sorted(
        [("A", "u1", s) for s in (0, 1, 2)]
        + [("A", "u1", 1)]
        + [("A", "u2", s) for s in (1, 2, 3)]
        + [("A", "u3", 0)]
        + [("B", "u1", 359), ("B", "u1", 360)]
        + [("B", "u2", 10)]
        + [("B", "u3", 8639), ("B", "u3", 8640)]
    )


def test_hourly_load_golden(conn_rows):
    got = _hourly(cc.hourly_load(cc.session_slots(cc.region_sessions(conn_rows(CASES)))))
    assert got == [
        ("A", D21, 0, 7),
        ("B", D21, 0, 2),
        ("B", D21, 1, 1),
        ("B", D21, 23, 1),
        ("B", D22, 0, 1),
    ]


def test_overlap_coverage_counts_the_missed_tail(conn_rows):
    slots = cc.session_slots(cc.region_sessions(conn_rows(CASES)), coverage="overlap")
    got = _hourly(cc.hourly_load(slots))
    assert got[0] == ("A", D21, 0, 8)


def test_repeats_and_shuffling_change_nothing(conn_rows):
    once = _hourly(cc.hourly_load(cc.session_slots(cc.region_sessions(conn_rows(CASES)))))
    twice = _hourly(cc.hourly_load(cc.session_slots(cc.region_sessions(conn_rows(list(reversed(CASES)) + CASES)))))
    assert once == twice


def test_total_equals_distinct_presence(conn_rows):
    slots = cc.session_slots(cc.region_sessions(conn_rows(CASES)))
    total = sum(r.user_slots for r in cc.hourly_load(slots).collect())
    assert total == cc.slot_presence(slots).count()


def test_stats_and_peak(conn_rows):
    slots = cc.session_slots(cc.region_sessions(conn_rows(CASES)))
    stats = {(r.station_id, r.day, r.hour): r for r in cc.hourly_load_stats(slots).collect()}
    a = stats[("A", D21, 0)]
    assert (a.user_slots, a.active_slots) == (7, 4)
    assert abs(a.mean_users - 7 / 4) < 1e-12
    peak = {(r.station_id, r.day, r.hour): r for r in cc.hourly_peak_concurrency(cc.slot_concurrency(slots)).collect()}
    # Slots 0 (u1, u3), 1 and 2 (u1, u2) all hold two subscribers: the earliest is slot 0.
    assert peak[("A", D21, 0)].peak_users == 2
    assert peak[("A", D21, 0)].peak_slot == T0 // 10


def test_max_duration_fails_instead_of_expanding(conn_rows):
    import pytest

    long_one = conn_rows([_session(0.0, 5 * 86400.0, A, "A", "u9")])
    with pytest.raises(Exception, match="max_duration_ms"):
        cc.session_slots(long_one, max_duration_ms=86_400_000).collect()


def test_overlong_sessions_flags_only_forward_long_ones(conn_rows):
    rows = conn_rows(CASES + [_session(0.0, 7200.5, A, "A", "u9")])
    got = cc.overlong_sessions(rows, 3_600_000).collect()
    assert [(r.imsi, r.length_ms) for r in got] == [("u9", 7_200_500)]


def test_local_hours_ignore_the_session_time_zone(spark, conn_rows):
    # The session zone in tests is America/New_York; the result must still be UTC+8 hours.
    got = _hourly(cc.hourly_load(cc.session_slots(cc.region_sessions(conn_rows(CASES)))))
    assert got[0][2] == 0 and spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


@pytest.mark.parametrize("coverage", ["sampled", "overlap"])
def test_masks_equal_slot_expansion_on_quarter_edges(conn_rows, coverage):
    q = 900.0  # seconds in a quarter hour
    edge_cases = CASES + [
        _session(q - 10.0, q + 0.0, A, "A", "e1"),  # ends exactly on a quarter boundary
        _session(q - 0.5, q + 0.4, A, "A", "e2"),  # sub-second across the boundary
        _session(639.9, 640.0, A, "A", "e3"),  # bit 63 and bit 64 of the quarter
        _session(629.0, 650.0, A, "A", "e3"),
        _session(100.0, 3 * 3600.0 + 7.0, B, "B", "e4"),  # many quarters
        _session(100.0, 3 * 3600.0 + 7.0, B, "B", "e4"),  # an exact repeat
        _session(-5000.0, -4000.5, B, "B", "e5"),  # the previous day
    ]
    site = cc.region_sessions(conn_rows(edge_cases))
    want = _hourly(cc.hourly_load(cc.session_slots(site, coverage=coverage)))
    assert _hourly(cc.hourly_load_of_sessions(site, coverage=coverage)) == want
    stats = {(r.station_id, r.day, r.hour): (r.user_slots, r.active_slots)
             for r in cc.hourly_load_stats_of_sessions(site, coverage=coverage).collect()}
    expected = {(r.station_id, r.day, r.hour): (r.user_slots, r.active_slots)
                for r in cc.hourly_load_stats(cc.session_slots(site, coverage=coverage)).collect()}
    assert stats == expected
    slots = cc.session_slots(site, coverage=coverage)
    assert sorted(map(tuple, cc.slot_presence_of_sessions(site, coverage).collect())) == sorted(
        map(tuple, cc.slot_presence(slots).collect())
    )
    assert sorted(map(tuple, cc.slot_concurrency_of_sessions(site, coverage).collect())) == sorted(
        map(tuple, cc.slot_concurrency(slots).collect())
    )
