"""Raw-line cases: short lines, bad numbers, blank lines, extra fields, strict mode."""

import pytest

from cellscope.plans import jobs
from cellscope.plans.rawlog import read_log_folder
from cellscope.sources import rawlog, text_logs


def _line(start="1345478401.500", end="1345478425.500", station="22295010007", imsi="u1",
          lon="120.09", lat="30.31", n=27, extra=()):
    fields = [start, end, station, imsi] + ["-"] * 21 + [lon, lat]
    return "\t".join((fields + list(extra))[: n + len(extra)])


# Made-up log lines for the test.
LINES = [
    ("ok", _line()),
    ("extra", _line(extra=("x", "y"))),
    ("short", _line(n=26)),
    ("bad_start", _line(start="NULL")),
    ("bad_end", _line(end="-")),
    ("blank", "   \r"),
    ("whole", _line(start="1345478401", end="1345478425") + "\r"),
    ("station_space", _line(station="22295010007 ")),
    ("missing_id", _line(imsi="")),
    ("exp", _line(lon="1e2")),
    ("nanoseconds", _line(start="1345564801527000000")),
    ("endless", _line(end="9" * 60)),
]


@pytest.fixture
def lines(spark):
    rows = [("f.tsv", i + 1, text) for i, (_, text) in enumerate(LINES)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_parse(lines):
    got = {r.line_no: r for r in rawlog.parse_sessions(lines).collect()}
    ok = got[1]
    assert (ok.start_ms, ok.end_ms, ok.station_id, ok.imsi, ok.lon, ok.lat) == (
        1345478401500, 1345478425500, "22295010007", "u1", 120.09, 30.31)
    assert got[2].lat == 30.31
    assert got[3].lat is None and got[3].lon == 120.09
    assert got[4].start_ms is None and got[5].end_ms is None
    assert all(getattr(got[6], c) is None for c in rawlog.SESSION_FIELDS)
    assert (got[7].start_ms, got[7].end_ms) == (1345478401000, 1345478425000)
    assert got[8].station_id == "22295010007 "
    assert got[9].imsi is None
    assert got[10].lon is None
    assert got[11].start_ms is None and got[11].end_ms == 1345478425500
    assert got[12].end_ms is None


def test_rejected_reasons(lines):
    got = {r.line_no: r.reason for r in rawlog.rejected_lines(lines).collect()}
    assert got == {3: "short", 4: "bad_start", 5: "bad_end", 6: "blank", 9: "missing_id", 10: "bad_position",
                   11: "bad_start", 12: "bad_end"}


def test_strict_mode_fails(lines):
    with pytest.raises(Exception, match="unusable log line"):
        rawlog.parse_sessions(lines, strict=True).collect()
    good = lines.where("line_no IN (1, 2, 7)")
    assert rawlog.parse_sessions(good, strict=True).count() == 3


def test_ingest_keeps_lines_with_numeric_start(lines):
    got = sorted(r.start_ms for r in rawlog.typed_log_rows(lines, "SET0822").collect() if r.start_ms)
    assert len(rawlog.typed_log_rows(lines, "SET0822").collect()) == 8
    quarantined = {r.line_no: r.reason for r in rawlog.quarantined_lines(lines).collect()}
    assert quarantined == {3: "short", 4: "bad_start", 6: "blank", 11: "bad_start"}
    assert got[0] == 1345478401000


@pytest.fixture
def log_folder(tmp_path):
    """The made-up lines in two files, one in a folder with an odd name, with all three line ends."""
    texts = [text.rstrip("\r") for _, text in LINES]
    (tmp_path / "day 1+").mkdir()
    (tmp_path / "day 1+" / "a.log").write_bytes("\r\n".join(texts).encode() + b"\r\n")
    (tmp_path / "b.log").write_bytes(b"\n\n" + "\r".join(texts[:2]).encode())
    return str(tmp_path)


def test_text_files_keep_file_and_line_number(spark, log_folder):
    want = {("day 1+/a.log", i + 1): text.strip() for i, (_, text) in enumerate(LINES)}
    want |= {("b.log", 1): "", ("b.log", 2): "", ("b.log", 3): LINES[0][1], ("b.log", 4): LINES[1][1]}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (old, "300"):  # a file in one split, and in several
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = {(r.path, r.line_no): r.line.strip() for r in text_logs.read_log_lines(spark, log_folder).collect()}
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    typed = {(r.path, r.line_no): r for r in read_log_folder(spark, log_folder).collect()}
    assert typed["b.log", 3].start_ms == 1345478401500 and typed["day 1+/a.log", 11].start_ms is None
    with pytest.raises(Exception, match="unusable log line"):
        read_log_folder(spark, log_folder, strict=True).collect()


def test_streamed_text_files(spark, log_folder, tmp_path_factory):
    out = tmp_path_factory.mktemp("stream")
    stream = text_logs.stream_log_lines(spark, log_folder)
    query = (
        stream.writeStream.format("parquet").option("checkpointLocation", str(out / "c")).option("path", str(out / "rows"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = {(r.path, r.line_no, r.line.strip()) for r in spark.read.parquet(str(out / "rows")).collect()}
    assert got == {(r.path, r.line_no, r.line.strip()) for r in text_logs.read_log_lines(spark, log_folder).collect()}


def test_jobs_run_from_text_files(spark, log_folder):
    lines = text_logs.read_log_lines(spark, log_folder)
    # Two usable copies of one stay of 24 s, another of the same subscriber at once: slots 40 to 42.
    load = {(r.station_id, r.hour): r.user_slots for r in jobs.concurrency_from_lines(lines).collect()}
    assert load["22295010007", 0] == 3
    assert jobs.mobility_from_lines(lines).count() > 0
