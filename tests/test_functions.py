from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from feedlake.functions.json import shape
from feedlake.functions.numeric import ratio_2dp
from feedlake.functions.text import clean_text, pg_array_text
from feedlake.functions.time import iso_to_ts
from feedlake.functions.urls import analytics_domain, devto_gold_domain, hn_gold_domain


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_three_domain_rules_disagree_on_one_url(spark):
    url = F.col("v")
    u = "https://WWW.Ex.com:8080/a"
    assert one(spark, hn_gold_domain(url), u) == "WWW.Ex.com:8080"
    assert one(spark, devto_gold_domain(url), u) == "www.ex.com:8080"
    assert one(spark, analytics_domain(url), u) == "ex.com:8080"


def test_hn_rule_falls_back_to_hn_host(spark):
    for u in [None, "", "no-scheme.example/path", "https:///path"]:
        assert one(spark, hn_gold_domain(F.col("v")), u) == "news.ycombinator.com"


def test_analytics_rule_keeps_query_before_slash(spark):
    assert one(spark, analytics_domain(F.col("v")), "HTTP://www.A.com?x=1") == "a.com?x=1"


def test_devto_rule_unknown_when_empty(spark):
    assert one(spark, devto_gold_domain(F.col("v")), "https:///x") == "unknown"


def test_clean_text_strips_unicode_space_and_blanks_to_null(spark):
    assert one(spark, clean_text(F.col("v")), "　 x  ") == "x"
    assert one(spark, clean_text(F.col("v")), " \t ") is None


def test_ratio_rounds_half_away_from_zero(spark):
    def r(n, d):
        return spark.range(1).select(ratio_2dp(F.lit(n), F.lit(d)).alias("r")).first()["r"]

    assert r(1005, 1000) == Decimal("1.01")
    assert r(-1005, 1000) == Decimal("-1.01")
    assert r(1, 3) == Decimal("0.33")
    assert r(2, 3) == Decimal("0.67")
    assert r(5, 0) is None


def test_iso_parsing_forms(spark):
    def p(text):
        return one(spark, iso_to_ts(F.col("v")), text)

    assert str(p("2024-01-02")) == "2024-01-02 00:00:00"
    assert str(p("2024-01-02T10:11:12+02:00")) == "2024-01-02 08:11:12"
    assert str(p("2024-01-02T10:11:12.5+00:00")) == "2024-01-02 10:11:12.500000"
    assert p("junk") is None
    assert p("2024-02-30") is None
    assert p("2024") is None


def test_pg_array_text_quotes_like_postgres(spark):
    arr = spark.createDataFrame([(["a", "b c", "", 'q"x', "null", "x,y"],)], "v array<string>")
    out = arr.select(pg_array_text(F.col("v")).alias("r")).first()["r"]
    assert out == '{a,"b c","","q\\"x","null","x,y"}'
    empty = spark.createDataFrame([([],)], "v array<string>").select(pg_array_text(F.col("v")).alias("r")).first()["r"]
    assert empty == "{}"


def test_iso_forms_equal_pythons(spark):
    texts = [
        "2024-0102", "2024-W01-1", "2024W01", "2024W537", "2020W537", "2020-W53", "2024-01-02T0304:05", "20240102T030405,1234567+0530",
        "2024-01-02T03:04:05-08", "2024-W00-1", "2024-W01-8", "2024-02-30", "2024-01-02T", "0001-01-01",
    ]

    def python(text):
        try:
            found = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (found if found.tzinfo else found.replace(tzinfo=timezone.utc)) - datetime(1970, 1, 1, tzinfo=timezone.utc)

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(iso_to_ts(F.col("t"))).alias("us")).collect()
    assert {r.t: r.us if r.us is None else timedelta(microseconds=r.us) for r in rows} == {t: python(t) for t in texts}


def test_json_text_must_end_with_its_value(spark):
    shapes = {
        '{"a":1} trailing': "invalid", "[1,2]]": "invalid", '{"a":1}, 0': "invalid", "1,0": "invalid", "1],[2": "invalid", "": "invalid",
        ' {"a":[1]}\n': "object", "[1,2] ": "array", "null": "null", '"x"': "string", "5": "number", "true": "boolean",
    }
    rows = spark.createDataFrame([(t,) for t in shapes], "t string").select("t", shape(F.col("t")).alias("s")).collect()
    assert {r.t: r.s for r in rows} == shapes
