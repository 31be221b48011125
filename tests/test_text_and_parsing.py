from pyspark.sql import functions as F

from quarry.functions.parsing import lenient_double, price_reject_reason, strict_boolean, strict_int
from quarry.functions.text import classic_tokens, unicode_tokens


def test_classic_tokens(spark):
    df = spark.createDataFrame(
        [("Nice hotel, nice!",), ("Café - hotel",), ("",), (None,), ("  a\tb  c\n",), ("x  y",)], "t string"
    )
    got = [r[0] for r in df.select(classic_tokens(F.col("t"))).collect()]
    assert got == [["nice", "hotel", "nice"], ["caf", "", "hotel"], [""], None, ["a\tb", "", "c\n"], ["x", "", "y"]]


def test_unicode_tokens(spark):
    df = spark.createDataFrame([("Café! ΟΔΟΣ İzmir 42x",), ("",), (None,), ("...",)], "t string")
    got = [r[0] for r in df.select(unicode_tokens(F.col("t"))).collect()]
    assert got == [["café", "οδοσ", "izmir", "42x"], [], None, []]


def test_lenient_price(spark):
    cases = [("120", 120.0), (" 95 ", 95.0), ("120.00", 120.0), ("$1,249", None), ("", None), (None, None),
             ("n/a", None), ("NaN", None), ("inf", None), ("1e999", None), ("-3.5e2", -350.0), ("\t7\n", 7.0),
             ("1_000", None), ("0", 0.0), ("10000", 10000.0)]
    df = spark.createDataFrame(cases, "p string, want double")
    for p, want, got, reason in df.select("p", "want", lenient_double(F.col("p")), price_reject_reason(F.col("p"))).collect():
        assert got == want, p
        if want is None:
            assert reason == ("null" if p is None else "empty" if p.strip() == "" else "unparseable")
        else:
            assert reason is None


def test_strict_int_and_boolean(spark):
    df = spark.createDataFrame([("12", "TRUE"), ("-3", "false"), ("2147483648", "yes"), (" 4", ""), ("x", None)],
                               "i string, b string")
    got = [tuple(r) for r in df.select(strict_int(F.col("i")), strict_boolean(F.col("b"))).collect()]
    assert got == [(12, True), (-3, False), (None, None), (None, None), (None, None)]
