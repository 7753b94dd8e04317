from vigil.schemas import DATASET_SCHEMA
from vigil.sources.csv_io import read_csv, unpack_keys, write_csv
from pyspark.sql import functions as F
import pytest


def test_round_trip_keeps_codes_empty_and_null(spark, scratch):
    rows = [
        (1, None, 2, 1, 6, 1, "2", "5", "048", "NA", 0, 1, 0),
        (2, 45.5, 1, 0, None, 0, "", None, None, "", 1, 0, 1),
    ]
    df = spark.createDataFrame(rows, DATASET_SCHEMA)
    write_csv(df, f"{scratch}/final")
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/final/*.csv"))
    assert "6.0" not in text
    back = read_csv(spark, f"{scratch}/final", DATASET_SCHEMA).orderBy("report_id").collect()
    assert [tuple(r) for r in back] == rows


def test_missing_file_fails(spark, scratch):
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/absent", DATASET_SCHEMA).collect()


def test_pipe_keys_split_back(spark):
    df = spark.createDataFrame([("A| B |",), ("",), ("X|Y",)], "p string")
    assert [r[0] for r in df.select(unpack_keys(F.col("p"))).collect()] == [["A", "B"], [], ["X", "Y"]]
