"""Building blocks of a training-data pipeline: search, archives, packing,
fingerprints, classifiers, tokenization, deduplication.

Nothing else in the package imports this subpackage.  ``jobs`` holds the named
queries over a folder of tables; every other module holds one operator with
its own interface.
"""
