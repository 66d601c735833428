"""Tables in a relational database such as PostgreSQL or MySQL, over JDBC."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from postflow.operators.offsets import exclude_stored_records
from postflow.schema import RECORD_KEY
from postflow.sources.tables import create_empty_df


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` (user, password, etc.) are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def embedded(cls, path: str) -> "Database":
        """Configure an embedded Derby database, which only the current process can use."""
        # Derby stores Spark strings as CLOBs, which it cannot compare.
        return cls(f"jdbc:derby:{path};create=true", {"pushDownPredicate": "false"}, 8)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char


class RelationalTable:
    """A table that is read and written over parallel JDBC connections.

    Reads are range-partitioned on the integer column ``split_by``, so they can use an index on it.
    Boundaries follow the column's quantiles, so outliers do not skew the partitions. If nulls or a
    single value span several partitions, those rows are bucketed by the integer ``spread_by``
    modulo that partition count. Both arguments use the database's SQL dialect.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        split_by: str,
        spread_by: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.split_by = split_by
        self.spread_by = spread_by

    def read(self) -> DataFrame:
        """Read all rows, with predicate pushdown and column pruning."""
        return self._query(self.name, predicates=self.predicates())

    def predicates(self) -> list[str]:
        """Return the partition predicates. Every row matches exactly one, even if added later."""
        column = self.split_by
        num_partitions = self.database.max_connections
        num_null_partitions, quantiles = self._quantiles(num_partitions)
        conditions = self._divided(f"{column} IS NULL", num_null_partitions)
        lower_condition = f"{column} IS NOT NULL"
        for boundary, num_buckets in sorted(Counter(quantiles).items()):
            conditions.append(
                f"{lower_condition} AND {column} {'<' if num_buckets > 1 else '<='} {boundary}"
            )
            if num_buckets > 1:
                conditions += self._divided(f"{column} = {boundary}", num_buckets)
            lower_condition = f"{column} > {boundary}"
        return [*conditions, lower_condition]

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(rows, "append")

    def replace(self, rows: DataFrame) -> None:
        """Truncate and reload the table. A failure leaves it incomplete until the next run."""
        self._write(rows, "overwrite")

    def compact(self) -> None:
        """Do nothing, since the database manages its own storage."""

    def _quantiles(self, num_partitions: int) -> tuple[int, list[int]]:
        """Return the partition count for null keys and the boundaries for non-null keys."""
        keys_query = f"(SELECT {self.split_by} AS k FROM {self.name}) split_keys"
        stats_sql = (
            "COUNT(*) AS n_rows, COUNT(k) AS n_known, MIN(k) AS low, MAX(k) AS high"
        )
        num_rows, num_non_null, min_key, max_key = self._query(
            f"(SELECT {stats_sql} FROM {keys_query}) figures"
        ).first()
        num_range_partitions = round(num_partitions * num_non_null / max(num_rows, 1))
        num_null_partitions = num_partitions - num_range_partitions if num_rows else 0
        if num_range_partitions < 2:
            return num_null_partitions, []
        keys_df = self._query(
            keys_query,
            column="k",
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=num_partitions,
        )
        percentiles = [i / num_range_partitions for i in range(1, num_range_partitions)]
        return (
            num_null_partitions,
            keys_df.agg(
                percentile_approx("k", percentiles, 100 * num_partitions)
            ).first()[0],
        )

    def _divided(self, condition: str, num_buckets: int) -> list[str]:
        if num_buckets < 2 or not self.spread_by:
            return [condition]
        bucket_expr = f"COALESCE(ABS(MOD({self.spread_by}, {num_buckets})), 0)"
        return [
            f"{condition} AND {bucket_expr} = {bucket}" for bucket in range(num_buckets)
        ]

    def _query(self, table: str, **partitioning) -> DataFrame:
        options = {"fetchsize": "10000", **self.database.options}
        df = self.spark.read.jdbc(
            self.database.url, table, properties=options, **partitioning
        )
        return df.coalesce(self.database.max_connections)

    def _write(self, rows: DataFrame, mode: str) -> None:
        options = {"batchsize": "10000", "truncate": "true", **self.database.options}
        # The JDBC writer's numPartitions option would also limit upstream parallelism.
        repartitioned_df = rows.repartition(self.database.max_connections)
        repartitioned_df.write.jdbc(self.database.url, self.name, mode, options)


class RelationalRecordTable(RelationalTable):
    """A relational table with one row per topic record that supports batch retries.

    Tasks commit independently, so a failed batch may be partially written. A stream terminates when
    a batch fails, so only the first batch of a run can be a retry, and it is deduplicated against
    the stored keys. A task that is lost right after its commit still writes its rows twice;
    :meth:`read` drops these duplicates.
    """

    def __init__(self, spark: SparkSession, database: Database, name: str, schema: str):
        super().__init__(spark, database, name, database.quote("src_offset"))
        self._schema = schema
        self._last_append_succeeded = False

    def create(self) -> None:
        """Create the table if it does not exist."""
        super().append(create_empty_df(self.spark, self._schema))

    def read(self) -> DataFrame:
        return super().read().dropDuplicates(list(RECORD_KEY))

    def append(self, rows: DataFrame, label: str = "") -> None:
        if not self._last_append_succeeded:
            self.create()
            rows = exclude_stored_records(
                rows, self._query(self.name).select(*RECORD_KEY)
            )
        self._last_append_succeeded = False
        super().append(rows)
        self._last_append_succeeded = True
