"""Relational targets over JDBC.

:func:`write_jdbc` appends in batches and is at-least-once.
:class:`TransactionalInsert` gives exactly-once inserts from a stream: each
micro-batch is first staged, then copied to the target and its batch id
recorded in one database transaction; a batch already recorded is skipped, so
replays after a failure or restart insert nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows with JDBC batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


class TransactionalInsert:
    """Exactly-once insert of ``columns`` plus ``insert_time`` into ``table``.

    ``columns`` maps column names to SQL types of the target."""

    def __init__(self, spark: SparkSession, url: str, table: str, columns: dict[str, str], properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.columns = columns
        self.properties = dict(properties or {})
        self.batches = f"{table}_batches"

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _exists(self, conn, name: str) -> bool:
        rs = conn.getMetaData().getTables(None, None, name.upper(), None)
        try:
            return bool(rs.next())
        finally:
            rs.close()

    def create(self) -> None:
        """Create the target and the batch record if missing."""
        conn = self._connect()
        try:
            st = conn.createStatement()
            if not self._exists(conn, self.table):
                cols = ", ".join(f'"{c}" {t}' for c, t in self.columns.items())
                st.executeUpdate(f'CREATE TABLE {self.table} ({cols}, "insert_time" TIMESTAMP)')
            if not self._exists(conn, self.batches):
                st.executeUpdate(f"CREATE TABLE {self.batches} (batch_id BIGINT PRIMARY KEY, committed_at TIMESTAMP)")
            st.close()
        finally:
            conn.close()

    def committed(self, batch_id: int) -> bool:
        conn = self._connect()
        try:
            st = conn.prepareStatement(f"SELECT 1 FROM {self.batches} WHERE batch_id = ?")
            st.setLong(1, int(batch_id))
            rs = st.executeQuery()
            found = bool(rs.next())
            rs.close()
            st.close()
            return found
        finally:
            conn.close()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: stage, then publish and record in one transaction."""
        self.create()
        if self.committed(batch_id):
            return
        staging = f"{self.table}_stage_{int(batch_id)}"
        cols = list(self.columns)
        df.select(*cols).write.jdbc(self.url, staging, mode="overwrite", properties=self.properties)
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            st = conn.createStatement()
            # Spark's JDBC writer quotes column names, so the SQL here does too
            names = ", ".join(f'"{c}"' for c in cols)
            st.executeUpdate(f'INSERT INTO {self.table} ({names}, "insert_time") SELECT {names}, CURRENT_TIMESTAMP FROM {staging}')
            st.executeUpdate(f"INSERT INTO {self.batches} (batch_id, committed_at) VALUES ({int(batch_id)}, CURRENT_TIMESTAMP)")
            conn.commit()
            st.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
            st.close()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)
