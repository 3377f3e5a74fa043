"""stridelake: a Spark-native lakehouse for fitness activity data.

Raw workout summaries, per-sample detail payloads and binary FIT recordings land
as a bronze layer of JSON items and binary objects.  Spark jobs merge new
landings into that layer idempotently, rebuild three typed silver tables
(``activities``, ``fit_records``, ``activity_metrics``) partitioned by year and
month, and expose them to Spark SQL and the DataFrame API together with a set
of training analytics.
"""

__version__ = "0.1.0"
