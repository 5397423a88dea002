"""Small hand-built tables with hand-computed expectations.

All rows are invented for the tests.
"""

from __future__ import annotations

TWEET_SCHEMA = ("tweet_id bigint, label int, created_at string, topic string, "
                "user_name string, text string")

# Seven labelled tweets (0 negative, 2 neutral, 4 positive).  Row 6 loses all
# of its tokens to the stop list but still counts as a document.
TWEETS = [
    (1, 4, "Tue May 05 10:00:01 PDT 2009", "NO_QUERY", "u1", "@dave good good day http://t.co/x1"),
    (2, 4, "Tue May 05 10:00:02 PDT 2009", "NO_QUERY", "u2", "Good movie, the best!"),
    (3, 0, "Tue May 05 10:00:03 PDT 2009", "NO_QUERY", "u3", 'bad day, "not good"'),
    (4, 0, "Tue May 05 10:00:04 PDT 2009", "NO_QUERY", "u4", "The movie was bad bad bad"),
    (5, 2, "Tue May 05 10:00:05 PDT 2009", "NO_QUERY", "u5", "movie at 8 #tonight"),
    (6, 0, "Tue May 05 10:00:06 PDT 2009", "NO_QUERY", "u6", "it is"),
    (7, 4, "Tue May 05 10:00:07 PDT 2009", "NO_QUERY", "u7", "best day :)"),
]

STOP_WORDS = ["the", "not", "was", "at", "it", "is"]

REQUESTS = [
    (1, ["good", "day"]),
    (2, ["bad", "movie"]),
    (3, ["bad", "bad", "zzz"]),
    (4, ["tonight", "8"]),
    (5, ["zzz"]),
]


def tweets_df(spark, rows=None):
    return spark.createDataFrame(rows or TWEETS, TWEET_SCHEMA)


def stop_df(spark, words=None):
    return spark.createDataFrame([(w,) for w in (words or STOP_WORDS)], "term string")


def requests_df(spark, rows=None):
    return spark.createDataFrame(rows or REQUESTS, "request_id bigint, args array<string>")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
