"""Input that must not pass silently, tables stored as folders, and repeated reports."""

import pytest

from tests.helpers import archive_frame, drug, report
from vigil.functions.codes import number_text_value
from vigil.operators.features import drug_entry_keys, extract_report_features, report_drug_keys
from vigil.plans import streams
from vigil.sources.csv_io import read_csv, write_csv
from vigil.sources.tables import read_table


def test_only_numbers_are_ages(spark):
    texts = ["12", " 3.5 ", "12d", "NaN", "Infinity", "1e2", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(number_text_value(df["t"])).collect()] == [12.0, 3.5, None, None, None, 100.0, None, None]


def test_csv_keeps_awkward_values(spark, scratch):
    values = [" US", "a\tb ", "two\nlines", 'say "x"', "back\\slash", "", None, "\\", ",", "NA"]
    rows = [(i, v) for i, v in enumerate(values)]
    write_csv(spark.createDataFrame(rows, "i int, v string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", "i int, v string").collect())) == rows


def test_missing_column_is_an_error(spark, small_tables, scratch):
    spark.read.parquet(f"{small_tables}/reports.parquet").drop("seriousnesshospitalization").write.parquet(f"{scratch}/reports.parquet")
    with pytest.raises(ValueError, match="seriousnesshospitalization"):
        read_table(spark, scratch, "reports")


def test_all_jobs_choose_the_same_copy(spark):
    copies = [report(7, drugs=[drug("1", product=name)], age=age) for name, age in (("ALPHA", "1"), ("BETA", "2"), ("GAMMA", "3"))]
    for order in (copies, copies[::-1]):
        df = archive_frame(spark, order)
        keys = extract_report_features(df).first()["drug_keys"]
        assert report_drug_keys(df).first()["drug_keys"] == keys
        assert [drug_entry_keys(df).first()["drug_key"]] == keys


def test_stream_reads_a_folder_table_and_resumes(spark, small_tables, scratch):
    pages = spark.read.parquet(f"{small_tables}/report_pages.parquet")
    pages.repartition(3).write.parquet(f"{scratch}/report_pages.parquet")
    counts = sorted(map(tuple, streams.streaming_class_distribution(spark, scratch, f"{scratch}/work").collect()))
    assert counts == sorted(map(tuple, streams.streaming_class_distribution(spark, small_tables).collect()))
    assert counts == sorted(map(tuple, streams.streaming_class_distribution(spark, scratch, f"{scratch}/work").collect()))
