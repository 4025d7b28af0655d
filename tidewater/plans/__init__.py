"""Named jobs. Each ``job(spark, data_dir, ...)`` reads the tables it needs from ``data_dir``
and returns its result DataFrame; parameters have the defaults the jobs are run with.

Beside some jobs is a DuckDB SQL constant (``*_SQL``) stating the same result over the same
tables, registered as views under their names; the tests compare the two.
"""
