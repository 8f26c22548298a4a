"""Jobs and reports that apply operators and models to a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write output also take an
``output_dir``, which defaults to a new directory in shared scratch space.

Each ``x_sql`` module is a reference implementation of ``x`` in plain DuckDB SQL, not designed to
scale. The tests validate the Spark jobs against these queries.
"""
