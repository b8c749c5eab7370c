"""aqueduct: batch and streaming jobs for air quality, book sales, activity logs and server metrics.

Every job is a composition of DataFrame and Structured Streaming calls; Spark plans, partitions
and shuffles the work. The package is organised by role:

* ``sources`` and ``sinks``: connectors (files, JDBC, Cassandra, Kafka and their file stand-ins);
* ``functions``: column-level helpers (payload decoding, time parsing, revenue, protobuf codecs);
* ``operators``: reusable table transforms (grouped measures, profiles, upserts, sessions, ranks);
* ``plans``: the jobs of each workload, as functions of a session and a table folder;
* ``streaming``: micro-batch runners and the streaming jobs.
"""

__version__ = "0.1.0"
