"""sentimill: tweet sentiment classification and keyword search as Spark jobs.

Every stage is a function from DataFrames to a DataFrame and every model is a
table, so the same code scores a handful of requests or a whole archive.

Subpackages:

- ``functions``: column expressions (cleaning, tokenizing, CSV fields, labels).
- ``sources``: readers and writers for raw lines, models and delimited exports.
- ``operators``: the relational building blocks (TF-IDF, search, kNN, Naive
  Bayes, valence lexicons, maximum entropy, quality reports, sketches).
- ``plans``: named jobs over a folder of tables, and folder-based entry points.
- ``streaming``: Structured Streaming versions of the scoring and ingest jobs.
"""

__version__ = "0.1.0"
