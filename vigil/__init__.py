"""vigil: Spark-native metric monitoring and search-exposure ranking.

Two workloads share the package:

* the **exposure ranking** side turns a search impression log into daily
  per-keyword product rankings, share reports and movement between days;
* the **metric monitor** side checks many business metric series at once for
  periodicity, fits seasonal trend forecasts and flags density outliers in the
  residuals of the newest observation.

Every operator is a ``DataFrame -> DataFrame`` function keyed by its group
columns, so a single Spark job handles all keywords or all series at once.
"""

__version__ = "0.1.0"
