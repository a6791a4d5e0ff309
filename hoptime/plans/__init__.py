"""Job entry points.

Each job takes a SparkSession and the input directory and returns a DataFrame. Jobs that write
tables also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each job module has a matching `_sql` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the results of the two.
"""
