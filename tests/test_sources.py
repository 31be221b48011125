import pytest

from quarry.plans import artists as A
from quarry.sources.text import read_delimited_table, read_header_csv, read_numeric_csv, read_positional_csv, write_quoted_csv


def test_delimited_load_splits_every_comma(spark, tmp_path):
    path = tmp_path / "artists.txt"
    # Made-up lines: a name with a comma shifts fields, short and long lines, bad integers.
    lines = [
        ",".join(f.name for f in A.ARTISTS_SCHEMA.fields),
        "m1,a,Name,UK,UK,t,rock; pop,40,100,TRUE",
        "m2,,Comma, Inc,US,US,t,jazz,7,8,false",
        "m3,b,Short",
        ",,,,,,,,,",
        "m4,c,X,,, ,x;y,12x,99999999999,maybe",
    ]
    path.write_text("\n".join(lines) + "\n")
    rows = [tuple(r) for r in read_delimited_table(spark, str(path), A.ARTISTS_SCHEMA).collect()]
    assert rows[0] == ("m1", "a", "Name", "UK", "UK", "t", "rock; pop", 40, 100, True)
    assert rows[1] == ("m2", "", "Comma", " Inc", "US", "US", "t", None, 7, None)
    assert rows[2] == ("m3", "b", "Short", None, None, None, None, None, None, None)
    assert rows[3] == ("", "", "", "", "", "", "", None, None, None)
    assert rows[4] == ("m4", "c", "X", "", "", " ", "x;y", None, None, None)


def test_header_csv_round_trip_keeps_every_string(spark, tmp_path):
    # Made-up texts with quotes, separators, line breaks, blanks and Unicode.
    texts = [None, "", " ", "a,b", 'say "hi"', "line1\nline2", "tab\there", "  padded  ", "café ☕", "\r\nx\r", '"', ","]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, t string")
    write_quoted_csv(df, str(tmp_path / "csv"))
    back = {r["id"]: r["t"] for r in read_header_csv(spark, str(tmp_path / "csv")).collect()}
    assert back == {str(i): t for i, t in enumerate(texts)}


def test_positional_csv_reads_quoted_fields(spark, tmp_path):
    (tmp_path / "f.csv").write_text('h0,h1,h2\n1,"a,b",3\n2,"x\ny",4\n')
    rows = [tuple(r) for r in read_positional_csv(spark, str(tmp_path)).collect()]
    assert rows == [("h0", "h1", "h2"), ("1", "a,b", "3"), ("2", "x\ny", "4")]


@pytest.fixture
def small_splits(spark):
    """Files are cut into stretches of a few lines."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "300")
    spark.conf.set(names[1], "1")
    yield
    for n, v in zip(names, before, strict=True):
        spark.conf.set(n, v)


def test_numeric_csv_keeps_line_order_over_many_tasks(spark, tmp_path, small_splits):
    rows = [(i * 0.1, -(i**3), 1 / (i + 1)) for i in range(2000)]
    for part, (lo, hi) in enumerate([(0, 700), (700, 700), (700, 2000)]):
        body = "".join(f"{a!r},{b}, {c!r} \n" for a, b, c in rows[lo:hi])
        (tmp_path / f"part-{part}.csv").write_text("9,9,9\n" + body)
    loaded = read_numeric_csv(spark, str(tmp_path), ["a", "b", "c"])
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert sorted(map(tuple, loaded.collect())) == [(i, *map(float, r)) for i, r in enumerate(rows)]


@pytest.mark.parametrize("line", ["1,x", "1,", "1", "1,2,3", "", "1,NaN", "1,Infinity", "1,1e999", "1,0x1p3", "1,2d", '1,"2"'])
def test_numeric_csv_stops_at_the_first_bad_line(spark, tmp_path, line):
    path = tmp_path / "numbers.csv"
    path.write_text(f"a,b\n1,2\n{line}\n3,4\n")
    with pytest.raises(ValueError, match="data line 1 "):
        read_numeric_csv(spark, str(path), ["a", "b"]).count()


def test_numeric_csv_with_nothing_but_a_header(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("a,b\n")
    assert read_numeric_csv(spark, str(tmp_path), ["a", "b"]).count() == 0
