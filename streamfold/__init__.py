"""streamfold: event analytics on tables and streams, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - reading and writing topics, files, databases and external stores.
* ``functions`` - column expressions for text, time, log, metric and JSON work.
* ``operators`` - reusable DataFrame -> DataFrame operators (windows, dedup,
  event sequences, joins, aggregates, change data, graphs, models).
* ``plans``     - the application jobs: each reads named tables from a data
  folder and returns the result DataFrame.
* ``streaming`` - Structured Streaming runners, sinks and stateful processors.
"""

from streamfold.session import make_session, scratch_dir

__all__ = ["make_session", "scratch_dir"]
