"""tallyframe: spreadsheet pivot reports turned into a validated monthly sales lake, as Spark jobs.

Layers:

* ``tallyframe.functions`` -- Column builders for the scalar rules (month numbers, label
  cleaning, period keys, exact sums, half-to-even rounding).
* ``tallyframe.operators`` -- DataFrame -> DataFrame steps: reshaping, pivot-cache decoding,
  sheet ranges, reconciliation, analytics, profiling, delivery and restatement checks.
* ``tallyframe.sources`` -- table readers and the lake: partitioned Parquet and CSV stages,
  dynamic partition overwrite, partition limits, and an ``.xlsx`` reader that runs on executors.
* ``tallyframe.plans`` -- composed jobs: extract, clean, validate, publish, profile and the
  whole validated flow, each as a function of ``(spark, data_root)`` or of DataFrames.
* ``tallyframe.streaming`` -- Structured Streaming jobs over workbook deliveries and the
  restatement feed, with checkpointed progress.
"""

__version__ = "0.1.0"
