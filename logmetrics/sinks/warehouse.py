"""One table per kind of event, with a column per key."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.sources.topics import RECORD_KEY


def write_event_tables(values: DataFrame, root: str, mode: str = "append") -> dict[tuple[str, str], str]:
    """Write the rows of :func:`logmetrics.operators.envelopes.warehouse_values` as one
    Parquet table per event table; returns where each lies.

    ``record`` says which record a row comes from; a key that an event lacks is
    null.  Only the tables' column names reach the driver.  Names that differ only
    in case need ``spark.sql.caseSensitive``."""
    names = values.groupBy("database_name", "table_name").agg(F.sort_array(F.collect_set("column_name")).alias("names")).collect()
    paths = {}
    for database, table, columns in names:
        own = values.filter((F.col("database_name") == database) & (F.col("table_name") == table))
        row = own.groupBy(F.struct(*RECORD_KEY).alias("record"))
        picked = [F.max(F.when(F.col("column_name") == c, F.col("column_value"))).alias(c) for c in columns]
        paths[database, table] = f"{root}/{quote(database, safe='')}/{quote(table, safe='')}"
        row.agg(*picked).write.mode(mode).parquet(paths[database, table])
    return paths
