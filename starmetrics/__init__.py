"""starmetrics: sales analytics over a retail star schema, built on Spark DataFrames.

Modules:

* ``functions`` - column helpers (calendar differences, truncating division,
  rounding, labels) and the banding rules;
* ``operators`` - DataFrame-to-DataFrame analyses: trends, running totals,
  comparisons, shares, segments, entity reports, dashboard aggregates, data
  quality and approximate summaries;
* ``sources`` - table schemas and readers, CSV landing parser, warehouse
  tables, report snapshots and external database reads;
* ``plans`` - ready-to-run jobs that read the tables from a folder and run one
  analysis, load or merge end to end;
* ``streaming`` - Structured Streaming versions of the trend, share and report
  jobs.
"""

__version__ = "0.1.0"
