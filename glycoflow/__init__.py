"""glycoflow: Spark jobs for cohort studies of glucose, wrist sensors and food diaries.

Modules:

* ``sources``   - readers for the raw per-subject tables and CSV/HTML inputs.
* ``functions`` - column expressions (time parsing, unit conversion, text tokens).
* ``operators`` - reusable DataFrame operators (interval joins, anchor alignment,
  row-order windows, filters, statistics, splits and model fitting).
* ``plans``     - end-to-end jobs that compose the operators into datasets.
* ``streaming`` - Structured Streaming ingest of glucose and sensor uploads.
"""

__version__ = "0.1.0"
