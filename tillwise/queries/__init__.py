"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take an
``output_dir``. Pass the same one to rerun or resume, or omit it to get a new directory under the
cluster's shared directory. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use
as an independent reference.
"""

# The chain's primary attach pair: predict whether a basket with this dish also contains this dip.
ANCHOR = "Ember Cutlet"
TARGET = "Ember Dip"
