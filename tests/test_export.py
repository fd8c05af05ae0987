import csv

from blotter.operators.prepare import prepare_incidents
from blotter.plans.ingest import ingest_export
from blotter.sources.export import EXPORT_HEADER, ingest_lines
from blotter.sources.incidents import load_csv_incidents

# Made-up export lines for the test, including broken ones.
GOOD = (
    '7,HZ1,01/05/2020 12:30:00 PM,001XX N STATE ST,0486,BATTERY,SIMPLE,"SCHOOL, PUBLIC, BUILDING",'
    "true,FALSE,111,1,42,32,08B,1176352,1900812,2020,01/06/2020 01:00:00 AM,41.8,-87.6,\"(41.8, -87.6)\""
)
QUOTES = GOOD.replace('"SCHOOL, PUBLIC, BUILDING"', '"A ""B"", C"')
EMPTY = GOOD.replace(",111,1,42,", ",,,42,").replace("1176352,1900812", ",")
LINES = [
    "\ufeff" + EXPORT_HEADER,
    GOOD + "\r",
    QUOTES,
    EMPTY,
    "",
    EXPORT_HEADER,
    GOOD[:40],
    GOOD.replace(",true,", ",Y,"),
    GOOD.replace(",111,1,", ",111,UNK,"),
    GOOD.replace("41.8,-87.6,", "N/A,-87.6,"),
    GOOD.replace("7,HZ1", "x7,HZ1"),
    GOOD,
]


def brute_force(lines):
    valid = []
    for no, line in enumerate(lines, 1):
        t = line[:-1] if line.endswith("\r") else line
        t = t[1:] if t.startswith("\ufeff") else t
        if not t.strip() or t == EXPORT_HEADER:
            continue
        f = next(csv.reader([t]))
        if len(f) != 22 or not f[0].isdigit() or f[8].lower() not in ("true", "false"):
            continue
        if f[9].lower() not in ("true", "false") or any(f[i] and not f[i].isdigit() for i in (10, 11, 12, 13, 17)):
            continue
        try:
            [float(f[i]) for i in (15, 16, 19, 20) if f[i]]
        except ValueError:
            continue
        valid.append((no, f))
    return valid


def test_ingest_matches_csv_module(spark):
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no int, line string")
    good, bad = ingest_lines(df)
    got = {r.line_no: r for r in good.collect()}
    expected = brute_force(LINES)
    assert sorted(got) == [no for no, _ in expected] == [2, 3, 4, 12]
    assert got[2].location_description == "SCHOOL, PUBLIC, BUILDING"
    assert got[3].location_description == 'A "B", C'
    assert got[4].beat is None and got[4].district is None and got[4].x_coordinate is None
    assert got[2].arrest is True and got[2].domestic is False and got[2].district == 1
    assert got[2].location == "(41.8, -87.6)"
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert sorted(reasons) == [7, 8, 9, 10, 11]
    assert reasons[8] == "bad_flag:arrest" and reasons[9] == "bad_integer:district"
    assert reasons[11] == "bad_id" and reasons[10] == "bad_number:latitude"


def test_unusual_text_stays_whole(spark):
    places = ["A\u0085B\u2028C", 'THE "OLD" MILL', "x" * 50_000, '"' * 2_500]
    lines = [GOOD.replace('"SCHOOL, PUBLIC, BUILDING"', '"' + places[0] + '"')]
    lines += [GOOD.replace('"SCHOOL, PUBLIC, BUILDING"', places[1])]
    lines += [GOOD.replace('"SCHOOL, PUBLIC, BUILDING"', '"' + place.replace('"', '""') + '"') for place in places[2:]]
    df = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    good, bad = ingest_lines(df)
    assert [row.location_description for row in good.orderBy("line_no").collect()] == places
    assert bad.count() == 0


def test_csv_files_and_stored_tables(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(LINES), encoding="utf-8")
    lines = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(LINES)], "file_name string, line_no int, line string")
    good, bad = ingest_export(lines, str(tmp_path / "tables"))
    assert (good.count(), bad.count()) == (4, 5)
    wanted = sorted(map(str, prepare_incidents(good).collect()))
    assert sorted(map(str, load_csv_incidents(spark, str(tmp_path / "export.csv")).collect())) == wanted
    assert len(wanted) == 3
