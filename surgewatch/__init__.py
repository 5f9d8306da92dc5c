"""surgewatch: find bursts of web traffic in access logs and event streams on Spark.

The library is a set of DataFrame-in, DataFrame-out functions that compose with
``DataFrame.transform``:

* ``sources``   readers and writers (raw logs, JSON-lines events, topic archives,
                the window-metrics store);
* ``functions`` column expressions (log grammar, time parsing, count coercion);
* ``operators`` batch transforms (parsing, filtering, sliding-window counts,
                ordered per-file sequences, metrics analytics);
* ``streaming`` the stateful streaming detector and archive replay;
* ``plans``     end-to-end jobs that read a folder of tables and return a result.
"""

__all__ = ["config", "schema"]
