import pytest
from pyspark.sql import functions as F

from tableload.functions.dates import pattern_regex, standardize_date
from tableload.functions.names import is_conforming, stamp_seconds
from tableload.functions.text import remove_spaces


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,pattern,expected",
    [
        ("20230131", "yyyyMMdd", "2023-01-31"),
        ("99991231", "yyyyMMdd", "9999-12-31"),
        ("00000000", "yyyyMMdd", None),
        ("20230230", "yyyyMMdd", None),
        ("20230131x", "yyyyMMdd", None),
        ("", "yyyyMMdd", None),
        (" 20230131", "yyyyMMdd", None),
        ("20231301", "yyyyMMdd", None),
        (None, "yyyyMMdd", None),
        ("31.01.2023", "dd.MM.yyyy", "2023-01-31"),
        ("1.2.2023", "dd.MM.yyyy", None),
        ("31.02.2024", "dd.MM.yyyy", None),
        ("2024.01.05", "dd.MM.yyyy", None),
        ("31/01/98", "dd/MM/yy", "2098-01-31"),
        ("05/01/24", "dd/MM/yy", "2024-01-05"),
        ("5/1/24", "dd/MM/yy", None),
        ("32/01/24", "dd/MM/yy", None),
        ("05/13/24", "dd/MM/yy", None),
    ],
)
def test_strict_dates(spark, value, pattern, expected):
    assert _one(spark, lambda c: standardize_date(c, pattern), value) == expected


def test_target_format(spark):
    assert _one(spark, lambda c: standardize_date(c, "yyyyMMdd", "dd/MM/yyyy"), "20230131") == "31/01/2023"


def test_pattern_regex():
    assert pattern_regex("yyyyMMdd") == "^[0-9]{4}[0-9]{2}[0-9]{2}$"
    assert pattern_regex("dd.MM.yyyy") == r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
    with pytest.raises(ValueError):
        pattern_regex("dd MMM yyyy")


@pytest.mark.parametrize(
    "mode,expected",
    [("all", "ab\t "), ("trim", "a  b\t "), ("whitespace", "ab")],
)
def test_remove_spaces_modes(spark, mode, expected):
    value = " a  b\t  "
    assert _one(spark, lambda c: remove_spaces(c, mode), value) == expected
    # Idempotent: a second pass changes nothing.
    assert _one(spark, lambda c: remove_spaces(remove_spaces(c, mode), mode), value) == expected


def test_remove_spaces_keeps_nulls_and_unicode(spark):
    assert _one(spark, lambda c: remove_spaces(c, "all"), None) is None
    assert _one(spark, lambda c: remove_spaces(c, "all"), "   ") == ""
    assert _one(spark, lambda c: remove_spaces(c, "whitespace"), "Łódź 測試 　é🙂") == "Łódź測試é🙂"


@pytest.mark.parametrize(
    "name,ok",
    [
        ("t_2024-01-01T00:00:00.1234567Z.parquet", True),
        ("t_2024-01-01T00:00:00Z", True),
        ("t_2024-01-01T00:00:00.1Z/", True),
        ("t_2024-01-01T00-00-00Z.parquet", False),
        ("T_2024-01-01T00:00:00Z.parquet", False),
        ("t_2024-01-01T00:00:00.1234567Z (1).parquet", False),
        ("zz_other.parquet", False),
        ("_tmp_1", False),
        ("t_2024-01-01T00:00:00.1234567890Z.parquet", False),
    ],
)
def test_conforming_names(spark, name, ok):
    df = spark.createDataFrame([(name, "T")], "name string, t string")
    assert df.select(is_conforming(F.col("name"), F.col("t"))).first()[0] is ok


def test_stamp_seconds(spark):
    df = spark.createDataFrame([("t_1970-01-01T00:01:00.5Z.parquet", "t")], "name string, t string")
    assert df.select(stamp_seconds(F.col("name"), F.col("t"))).first()[0] == pytest.approx(60.5)
