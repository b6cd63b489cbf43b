"""airstream: air-quality telemetry processing on Spark.

Sensor readings arrive as JSON messages on a topic.  The package parses them
into typed rows, matches positions to the nearest named place with an
ellipsoidal geodesic, flags dangerous pollution, raises alerts, counts and
reconciles messages, and delivers results to topics, CSV archives and
document stores.  Every transform is a plain DataFrame function, so the same
code runs on a batch table and on a Structured Streaming source.

Layout:

* ``functions``  - column expressions (payload parsing, levels, geodesics, time)
* ``sources``    - readers and writers for tables, topics, archives and stores
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - the named reports and jobs, each ``(spark, tables_dir)``
* ``streaming``  - long-running streaming jobs with checkpoints
"""

__version__ = "0.1.0"
