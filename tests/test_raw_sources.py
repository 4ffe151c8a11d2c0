"""Reading delivered files: header layouts, file names, line ends. The files are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from orchard.plans import books
from orchard.sources.files import read_deliveries, read_text_files

SCHEMA = T.StructType([T.StructField("year", T.StringType()), T.StructField("file_name", T.StringType()), T.StructField("n", T.LongType()), T.StructField("share", T.DoubleType())])


def test_layouts_meet_in_one_schema(spark, tmp_path):
    (tmp_path / "2010 a+b.csv").write_text('year,n,share\n2010,1,0.5\n"2010, late",2,\n')
    (tmp_path / "2011.csv").write_text("share,extra,n,year\n0.25,x,3,2011\n")
    (tmp_path / "2012.csv").write_text("Year,n\n2012,4\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "_notes").write_text("not data")
    parts = tmp_path / "2013.csv"
    parts.mkdir()
    (parts / "part-0.csv").write_text("year,n,share\n2013,5,1\n")
    (parts / "part-1.csv").write_text("year,n,share\n2013,6,1\n")
    found = read_deliveries(spark, str(tmp_path), SCHEMA, renamed={"Year": "year"})
    assert found.columns == SCHEMA.names
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [
        ("2010", "2010 a+b.csv", 1, 0.5), ("2010, late", "2010 a+b.csv", 2, None), ("2011", "2011.csv", 3, 0.25), ("2012", "2012.csv", 4, None),
        ("2013", "2013.csv", 5, 1.0), ("2013", "2013.csv", 6, 1.0)]


def test_wrong_type_stops_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("year,n\n2010,many\n")
    with pytest.raises(Exception, match="many|MALFORMED|malformed"):
        read_deliveries(spark, str(tmp_path), SCHEMA).collect()


def test_folder_without_files(spark, tmp_path):
    assert read_deliveries(spark, str(tmp_path), SCHEMA).count() == 0
    assert read_text_files(spark, str(tmp_path)).count() == 0


def test_whole_files_as_rows(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes("head\r\n*** START OF ONE ***\r\nÉté one\r\n\r\ntwo\r\n*** END ***\r\n".encode())
    (tmp_path / "two.txt").write_bytes(b"no marks\n")
    found = {r.file_name: r.text for r in read_text_files(spark, str(tmp_path)).collect()}
    assert found == {"one.txt": "head\n*** START OF ONE ***\nÉté one\n\ntwo\n*** END ***\n", "two.txt": "no marks\n"}
    model = books.language_models_of_files(spark, str(tmp_path), n=2)
    assert {tuple(r.ngram) for r in model.collect()} == {("\x02", "Été"), ("Été", "one"), ("one", "\x03"), ("\x03", "\x02"), ("\x02", "two"), ("two", "\x03")}
