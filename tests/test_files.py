"""CSV round trips of customer tables, with awkward text made up for the test."""

import datetime as dt
import os
import tempfile

import pytest

from oracle import differences
from rfmforge.plans.rfm import run_rfm_job
from rfmforge.sources.files import CSV_OPTIONS, read_archives, read_csv, read_transactions, write_avro, write_csv
from rfmforge.plans import catalog as C

SCHEMA = "track_id string, note string, n bigint, x double, d date, t timestamp_ntz"
ROWS = [
    ("GUEST ", 'a "quoted", comma', 1, 1.5, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12, 30, 5, 123456)),
    (" lead", "line\nbreak", None, None, None, None),
    ("", "", 3, 1.23456789e7, dt.date(2024, 12, 31), dt.datetime(2024, 12, 31, 0, 0)),
    (None, None, 4, -0.01, dt.date(2023, 2, 28), dt.datetime(2023, 2, 28, 23, 59, 59, 1)),
]


def _fresh():
    return os.path.join(tempfile.mkdtemp(prefix="rfmforge-csv-"), "out")


def test_round_trip_keeps_text_and_types(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for single in (False, True):
        path = _fresh()
        write_csv(df, path, mode="overwrite", single_file=single)
        back = read_csv(spark, path, df.schema)
        assert differences(back, df.toPandas()) == []
        if single:
            assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_append_adds_a_copy(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = _fresh()
    write_csv(df, path)
    write_csv(df, path)
    assert read_csv(spark, path, df.schema).count() == 2 * len(ROWS)


def test_customer_csv_export(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = C.customer_csv_export(spark, folder)
    assert differences(got, C.customer_segments(spark, folder).toPandas()) == []


def _write(df, fmt, path):
    if fmt == "avro":
        write_avro(df, path)
    elif fmt == "csv":
        write_csv(df, path)
    else:
        df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").format(fmt).save(path)


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_archives_keep_every_value(spark, fmt):
    df, path = spark.createDataFrame(ROWS, SCHEMA), _fresh()
    _write(df, fmt, path)
    assert differences(read_archives(spark, {fmt: path}, df.schema), df.toPandas()) == []
    assert read_archives(spark, {fmt: path}, df.schema).where("track_id is null").count() == 1


def test_bad_values_stop_the_read(spark):
    path = _fresh()
    write_csv(spark.createDataFrame([("A", "x")], "track_id string, n string"), path)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        read_transactions(spark, path, "csv", "track_id string, n bigint").collect()


def test_avro_read_skips_other_files(spark):
    df, path = spark.createDataFrame(ROWS[:1], "track_id string, note string, n bigint, x double, d date, t timestamp_ntz"), _fresh()
    write_avro(df, path)
    with open(os.path.join(path, "stray.txt"), "w") as stray:
        stray.write("not avro")
    assert read_transactions(spark, path, "avro").count() == 1


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "avro"])
def test_job_reads_every_format(spark, data_dir, fmt):
    folder = os.path.join(data_dir, "sf0.001")
    lines, path = C.table(spark, folder, "purchase_lines").drop("memo"), _fresh()
    _write(lines, fmt, path)
    schema = lines.schema if fmt in ("csv", "json") else None
    result = run_rfm_job(spark, path, C.JOB_MAPPING, f"{path}-out/customers", f"{path}-out/summary", fmt, "2024-01-01", "2024-12-31", schema=schema)
    assert differences(result.customers.drop("uid"), C.customer_segments(spark, folder).toPandas()) == []


def test_job_reads_separated_text_with_its_options(spark):
    path = _fresh()
    rows = [("A", "2024-01-05 10:00:00", 2.5), ("A", "2024-01-06 00:00:00", 1.0)]
    spark.createDataFrame(rows, "who string, at string, paid double").write.options(**CSV_OPTIONS, sep=";").csv(path)
    mapping = {"who": "track_id", "at": "tranx_date", "paid": "amount"}
    out = f"{path}-out/customers", f"{path}-out/summary"
    result = run_rfm_job(spark, path, mapping, *out, "csv", "2024-01-01", "2024-01-31", reader_options={"sep": ";"})
    assert [(r["track_id"], r["monetary_value"]) for r in result.customers.collect()] == [("A", 3.5)]
