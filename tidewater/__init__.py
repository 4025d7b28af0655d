"""tidewater: event-time analytics over sensor, login, topic and change-event data on Spark.

The package is a set of plain functions from DataFrame to DataFrame:

* ``sources``   read tables, CSV lines and topic frames, and validate what they decode;
* ``functions`` column expressions (event time, clocks, JSON, labels, random ints);
* ``operators`` batch operators (windows, row frames, changelogs, lateness, patterns, CDC);
* ``streaming`` the same operators on streaming DataFrames, stateful operators and sinks;
* ``plans``     named jobs of the form ``job(spark, data_dir) -> DataFrame``.

Every operator works on whole tables. Ordered computations (running sums, previous rows,
watermarks, range counts) are split into key and time blocks so that a hot key never lands
in a single task.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
