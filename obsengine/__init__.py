"""obsengine: keyed weather-observation analytics on Apache Spark.

The library turns raw current-weather documents (nested JSON, polled per
city) into a city catalog, per-country baselines, sliding-window metrics,
their distance from the baseline and k-means cluster labels, in batch and
as Structured Streaming jobs.

Layout:
  functions/  column expressions (event time, bounds, number parsing, JSON)
  sources/    readers: observation history and streams, dimension files,
              enveloped JSON, poller dump files
  sinks/      writers: enveloped JSON, partitioned tables, CSV summaries
  operators/  DataFrame -> DataFrame building blocks
  streaming/  Structured Streaming jobs with stable checkpoints
  plans/      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
