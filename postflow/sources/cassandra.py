"""A Cassandra serving table, accessed through the Spark Cassandra Connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CassandraTable:
    """An existing Cassandra table. ``options``, such as the hosts, are passed to the connector."""

    spark: SparkSession
    keyspace: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.apache.spark.sql.cassandra"

    def read(self) -> DataFrame:
        """Read all rows from the table."""
        return self.spark.read.format(self.connector).options(**self._options()).load()

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows. Cassandra upserts by primary key, so retries are idempotent."""
        rows.write.format(self.connector).options(**self._options()).mode(
            "append"
        ).save()

    def replace(self, rows: DataFrame) -> None:
        """Truncate and reload the table. A failure leaves it incomplete until the next run."""
        options = self._options() | {"confirm.truncate": "true"}
        rows.write.format(self.connector).options(**options).mode("overwrite").save()

    def compact(self) -> None:
        """No-op: Cassandra handles compaction automatically."""

    def _options(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.name, **self.options}
