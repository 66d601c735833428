"""A star schema of cleaned events, loaded incrementally with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
    zeroifnull,
)

from postflow.functions.fields import tags
from postflow.operators.joins import Salting, salted_join
from postflow.operators.offsets import exclude_stored_records
from postflow.operators.positions import number_rows
from postflow.schema import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    RECORD_KEY,
    RECORD_KEY_SCHEMA,
)
from postflow.sources.tables import ParquetTable
from postflow.workspace import materialize, materialize_counted, work_scope

FACT_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, unique_id string, follower_count bigint, load_id int, "
    "profile_key bigint, category_key bigint"
)


class Dimension(ParquetTable):
    """Maps each distinct value of ``value_column`` to a positive, increasing surrogate ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, value_column: str):
        super().__init__(spark, path, f"{key} bigint, {value_column} string")
        self._key, self._name = key, value_column

    def with_keys(self, df: DataFrame, value_counts: DataFrame) -> DataFrame:
        """Insert new dimension values and add each row's surrogate key (null for null values).

        New values and hot keys are identified from ``value_counts``, so ``df`` is scanned once.
        """
        existing_df = self.read()
        dimension_counts = value_counts.where(col("dimension") == self._name)
        counts = dimension_counts.select(col("value").alias(self._name), "count")
        values = counts.select(self._name).dropna()
        new_values = number_rows(
            values.join(existing_df, self._name, "left_anti"), [self._name]
        )
        if new_values.count:
            (max_key,) = existing_df.agg(zeroifnull(F.max(self._key))).first()
            self.append(
                new_values.rows.withColumn(self._key, col("position") + max_key + 1)
            )
            self.compact()
        return Salting.from_counts(counts, [self._name], RECORD_KEY).join(
            df, self.read(), "left"
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add the dimension value for each row's surrogate key."""
        return salted_join(df, self.read(), [self._key], RECORD_KEY, "left")


class Warehouse:
    """An event fact table, an event-tag bridge table and three dimensions under ``base_path``."""

    TABLES = ("event_facts", "event_tags", "profiles", "categories", "tags")

    def __init__(self, spark: SparkSession, base_path: str):
        self.event_facts = ParquetTable(spark, f"{base_path}/event_facts", FACT_SCHEMA)
        bridge_schema = f"{RECORD_KEY_SCHEMA}, tag_key bigint"
        self.event_tags = ParquetTable(spark, f"{base_path}/event_tags", bridge_schema)
        self.profiles = Dimension(
            spark, f"{base_path}/profiles", "profile_key", "poster_name"
        )
        self.categories = Dimension(
            spark, f"{base_path}/categories", "category_key", "category"
        )
        self.tags = Dimension(spark, f"{base_path}/tags", "tag_key", "tag")

    def load(self, events: DataFrame, load_id: int) -> None:
        """Deduplicate and append the cleaned events whose partition and offset are not yet loaded.

        Dimensions are written first and facts last, each table atomically. An interrupted load
        therefore leaves no orphaned foreign keys, and rerunning completes it.
        """
        columns = (
            *ENVELOPE_COLUMNS,
            "unique_id",
            "follower_count",
            "poster_name",
            "category",
            "tag_list",
        )
        with work_scope(events.sparkSession):
            new_events = materialize_counted(
                self._unloaded(events.select(*columns)), "new-events"
            )
            if not new_events.count:
                return
            counts = materialize(_value_counts(new_events.rows), "value-counts")
            unlinked_events = self._unlinked(new_events.rows)
            exploded_tags = unlinked_events.select(
                *RECORD_KEY, explode(tags("tag_list")).alias("tag")
            )
            self.event_tags.append(self.tags.with_keys(exploded_tags, counts))
            facts = self.profiles.with_keys(
                self.categories.with_keys(new_events.rows, counts), counts
            )
            self.event_facts.append(facts.withColumn("load_id", lit(load_id)))
        self.event_tags.compact()
        self.event_facts.compact()

    def create_views(self) -> None:
        """Register each table in ``TABLES`` as a temporary view of the same name."""
        for name in self.TABLES:
            getattr(self, name).read().createOrReplaceTempView(name)

    def events(self) -> DataFrame:
        """Return each fact with its dimension values, sorted ``tags`` and matching ``tag_keys``."""
        tag_pairs = array_sort(collect_list(struct("tag", "tag_key"))).alias("pairs")
        tags_by_event = (
            self.tags.with_names(self.event_tags.read())
            .groupBy(*RECORD_KEY)
            .agg(tag_pairs)
        )
        facts = self.event_facts.read()
        # Detect hot categories before the profile join; doing so afterwards would run it twice.
        category_salting = Salting(facts, ["category_key"], RECORD_KEY)
        enriched_facts = category_salting.join(
            self.profiles.with_names(facts), self.categories.read(), "left"
        )
        return enriched_facts.join(tags_by_event, list(RECORD_KEY), "left").select(
            *ENVELOPE_COLUMNS,
            "unique_id",
            "follower_count",
            "load_id",
            "profile_key",
            "poster_name",
            "category_key",
            "category",
            coalesce("pairs.tag", array()).alias("tags"),
            coalesce("pairs.tag_key", array()).alias("tag_keys"),
        )

    def _unloaded(self, events: DataFrame) -> DataFrame:
        """Return the distinct events that are not yet in the fact table."""
        if self.event_facts.is_new():
            return events.distinct()
        # The check scans the events twice, so materialize them to decode topic records only once.
        incoming_events = materialize(events, "arrived-events")
        return exclude_stored_records(
            incoming_events.distinct(), self.event_facts.read()
        )

    def _unlinked(self, new_events: DataFrame) -> DataFrame:
        """Return the new events that have no rows in the bridge table yet.

        Each load writes once to the bridge table and once to the fact table. Equal write counts
        mean no load failed between the two, so only events in the fact table have bridge rows.
        """
        if self.event_tags.n_writes() == self.event_facts.n_writes():
            return new_events
        return exclude_stored_records(new_events, self.event_tags.read())


def _value_counts(events: DataFrame) -> DataFrame:
    """Count events by ``dimension`` and ``value``, including nulls."""
    value_arrays = events.select(
        array("poster_name").alias("poster_name"),
        array("category").alias("category"),
        tags("tag_list").alias("tag"),
    )
    unpivoted_df = value_arrays.unpivot([], value_arrays.columns, "dimension", "values")
    values = unpivoted_df.select("dimension", explode("values").alias("value"))
    return values.groupBy("dimension", "value").count()
