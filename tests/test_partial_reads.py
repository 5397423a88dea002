"""Searches read only the buckets they need, and updates rewrite only the ranges they touch."""

from __future__ import annotations

import re
from pathlib import Path
from sentimill.plans import archive
from sentimill.sources import id_ranges


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_archive_can_start_empty(spark, tmp_path):
    schema = "tweet_id bigint, label int, created_at string, topic string, user_name string, text string"
    id_ranges.create(spark.createDataFrame([], schema), str(tmp_path), "tweet_id")
    assert id_ranges.read(spark, str(tmp_path)).count() == 0
    for number in (7, 3, 900):
        line = spark.createDataFrame([("a", 1, f'"4","{number}","d","q","u","made up"')],
                                     "file_name string, line_no bigint, line string")
        archive.merge_lines(spark, str(tmp_path), line)
    assert [r[0] for r in id_ranges.read(spark, str(tmp_path)).select("tweet_id").orderBy("tweet_id").collect()] == [3, 7, 900]
