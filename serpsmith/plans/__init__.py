"""Job entry points. Each takes a Spark session and the input data directory, and returns its result.

All jobs accept ``settings``. Those that write also accept ``work_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Most modules have a companion ``*_sql`` module with an
independent DuckDB SQL implementation, which the tests use as a reference.
"""
