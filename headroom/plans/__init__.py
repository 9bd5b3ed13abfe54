"""The lender's jobs, with one package per subject area.

In each package, ``queries.py`` defines the entry points, which take a SparkSession and the source data directory.
The other modules contain the DataFrame transformations, and ``sql/`` has a plain SQL equivalent of each result.
"""
