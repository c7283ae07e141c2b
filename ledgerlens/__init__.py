"""ledgerlens: anomaly scoring and reporting for transactional tables on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (cleaning, data
quality, features, profiling, detectors, evaluation and dashboard tables) plus
jobs that chain them for three domains: insurance claims, card payments and
fund settlements.

Layout:

- ``sources``: declared schemas, readers and writers.
- ``functions``: column expressions shared by many operators.
- ``operators``: the operators themselves.
- ``plans``: jobs and named queries that read a data folder and chain operators.
- ``streaming``: Structured Streaming versions of the payment velocity and
  alert jobs.
"""

__version__ = "0.1.0"
