"""logmetrics: service-log monitoring and event routing on Spark.

Raw ``k=v`` logs and JSON events become typed tables; traffic, latency and
failure metrics are computed over tumbling, sliding and session windows; daily
counters, running totals, per-record and threshold alerts, topic routing and
dimension enrichment are DataFrame operators that run on batch tables and on
Structured Streaming alike.
"""

__version__ = "0.1.0"
