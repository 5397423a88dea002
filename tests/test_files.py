"""Starting from folders of plain files gives the same as starting from tables of their lines."""

from __future__ import annotations

import pytest
from sentimill.plans import archive, lexicon, naive_bayes
from sentimill.sources.models import read_pointer, write_pointer
from sentimill.sources.text_lines import read_numbered_lines

from .fixtures import stop_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lines_are_numbered_across_splits(spark, tmp_path):
    # Made-up files of which one is read in many splits.
    long = [f"line {i} " + "x" * (i % 90) for i in range(2000)]
    (tmp_path / "a long one.txt").write_text("\n".join(long))
    (tmp_path / "b.txt").write_bytes(b"first\r\n\nthird\rfourth\n\r\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = {(r["file_name"], r["line_no"]): r["line"] for r in read_numbered_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("a long one.txt", i + 1): line for i, line in enumerate(long)}
    expected |= {("b.txt", i): line for i, line in enumerate(["first", "", "third", "fourth", "", ""], 1)}
    assert found == expected


def test_archive_files_train_a_model(spark, tmp_path):
    # Invented archive lines: a header, two tweets and a damaged label.
    lines = ['"polarity","id","date","query","user","text"', '"4","1","d","NO_QUERY","u","good ""day"""',
             '"0","2","d","NO_QUERY","u","bad day"', '"x","3","d","NO_QUERY","u","t"']
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "one.csv").write_text("\r\n".join(lines) + "\r\n")
    valid, rejected = archive.ingest_files(spark, str(tmp_path / "csv"), str(tmp_path / "archive"))
    assert rows(valid.select("file_name", "line_no", "label", "tweet_id", "text")) == [
        ("one.csv", 2, 4, 1, 'good "day"'), ("one.csv", 3, 0, 2, "bad day")]
    assert rows(rejected.select("line_no", "reason")) == [(1, "bad_label"), (4, "bad_label")]
    stop_df(spark).write.parquet(str(tmp_path / "stop"))
    model = naive_bayes.train_and_save(spark, str(tmp_path / "archive/valid"), str(tmp_path / "stop"), str(tmp_path / "nb"))
    assert model is not None


def test_list_files_build_the_same_lexicon(spark, data_root, odd, tmp_path):
    table = spark.read.parquet(f"{odd}/lexicon_lines.parquet").where("line is not null and list_name is not null")
    lists = table.select("list_name", "line_no", "line").distinct().toPandas().sort_values("line_no")
    (tmp_path / "lists").mkdir()
    for name, lines in lists.groupby("list_name"):
        (tmp_path / "lists" / name).write_bytes("".join(line + "\n" for line in lines["line"]).encode())
    built = lexicon.build_from_files(spark, str(tmp_path / "lists"), str(tmp_path / "from-files"))
    assert rows(built) == rows(lexicon.save_lexicon(table, str(tmp_path / "from-table")))


def test_pointer_moves_only_when_complete(spark, tmp_path):
    folder = str(tmp_path / "current")
    assert read_pointer(spark, folder) is None
    for version in (0, 1):
        write_pointer(spark, folder, {"version": version})
    assert read_pointer(spark, folder) == {"version": 1}
    # What a stop in the middle of a write leaves behind.
    (tmp_path / "current" / "pointer=3" / "_temporary").mkdir(parents=True)
    assert read_pointer(spark, folder) == {"version": 1}
    write_pointer(spark, folder, {"version": 2})
    assert read_pointer(spark, folder) == {"version": 2}
