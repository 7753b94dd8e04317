import pytest
from pyspark.sql import functions as F

from vigil.functions import code_is, integer_text_value, normalize_drug_name, string_list, strip_spaces

NAME_CASES = [
    ("Metformin HCl 500mg tablet", "METFORMIN HCL TABLET"),
    ("  aspirin   81 mg  ", "ASPIRIN"),
    ("co-trimoxazole", "CO"),
    ("amoxicillin/clavulanate", "AMOXICILLIN"),
    ("ramipril 2.5mg", "RAMIPRIL 2."),
    ("hydrocortisone 1% cream", "HYDROCORTISONE 1% CREAM"),
    ("dextrose 5%w", "DEXTROSE W"),
    ("insulin 100 units", "INSULIN"),
    ("vitamin b12", "VITAMIN B12"),
    ("(unknown)", ""),
    ("500mg", ""),
    ("straße", "STRASSE"),
    ("\tlevo thyroxine 50 MCG\n", "LEVO THYROXINE"),
    ("ibuprofen 200MG tablet (oral)", "IBUPROFEN TABLET"),
]


def test_normalize_drug_name(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in NAME_CASES] + [(None,)], "raw string")
    got = [r["key"] for r in df.select(normalize_drug_name(F.col("raw")).alias("key")).collect()]
    assert got == [key for _, key in NAME_CASES] + [None]


def test_code_tests_follow_trimmed_text(spark):
    df = spark.createDataFrame([(" 1 ",), ("1",), ("1.0",), ("01",), (None,), ("2",)], "c string")
    got = [r[0] for r in df.select(code_is(F.col("c"), "1")).collect()]
    assert got == [True, True, False, False, False, False]


def test_integer_text(spark):
    df = spark.createDataFrame([("6",), (" 3 ",), ("6.0",), ("x",), (None,), ("+2",), ("-1",), ("1_0",)], "c string")
    got = [r[0] for r in df.select(integer_text_value(F.col("c"))).collect()]
    assert got == [6, 3, None, None, None, 2, -1, None]


def test_strip_spaces_is_unicode_aware(spark):
    df = spark.createDataFrame([("\t a b \n",), (" x　",)], "c string")
    assert [r[0] for r in df.select(strip_spaces(F.col("c"))).collect()] == ["a b", "x"]


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"v": ["A", "B"]}', ["A", "B"]),
        ('{"v": "A"}', ["A"]),
        ('{"v": " "}', []),
        ('{"v": null}', None),
        ("{}", None),
        ('{"v": []}', []),
    ],
)
def test_string_list(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string").select(F.from_json("b", "v variant").alias("j"))
    assert df.select(string_list(F.col("j.v"))).first()[0] == expected
