"""Writers.  Every writer that a stream drives through ``foreachBatch`` is
keyed by the micro-batch id, so replaying a batch after a failure leaves the
target unchanged."""

from logmetrics.sinks.counters import CounterTable
from logmetrics.sinks.files import write_delimited, write_hourly, write_partitioned_by_topic
from logmetrics.sinks.jdbc import TransactionalInsert, write_jdbc
from logmetrics.sinks.outbox import append_outbox
from logmetrics.sinks.tables import append_batch, append_table

__all__ = [
    "CounterTable",
    "TransactionalInsert",
    "append_batch",
    "append_outbox",
    "append_table",
    "write_delimited",
    "write_hourly",
    "write_jdbc",
    "write_partitioned_by_topic",
]
