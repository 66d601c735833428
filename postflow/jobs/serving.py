"""Load the serving table from documents, from the archive, or by merging new events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from postflow.operators.cleaning import clean_events, select_serving_columns
from postflow.operators.decoding import decode, is_usable, message_status
from postflow.operators.events import get_latest_posts
from postflow.operators.joins import lookup_join
from postflow.operators.ranking import latest_per_key
from postflow.schema import (
    DOCUMENT_SCHEMA,
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    SERVING_SCHEMA,
)
from postflow.sources.documents import Layout, read_documents
from postflow.sources.tables import ParquetTable, Table, UpsertTable
from postflow.workspace import cached


def rejected_documents_table(spark: SparkSession, quarantine_path: str) -> ParquetTable:
    """Return the quarantine table for documents rejected by the last load."""
    return ParquetTable(spark, quarantine_path, f"{DOCUMENT_SCHEMA}, status string")


def load_document_folder(
    spark: SparkSession,
    source_path: str,
    target: Table,
    quarantine_path: str,
    follower_rule: str = "exact",
    layout: Layout = "files",
) -> None:
    """Read a directory of JSON documents, clean them and overwrite the serving table."""
    load_documents(
        read_documents(spark, source_path, layout),
        target,
        quarantine_path,
        follower_rule,
    )


def load_documents(
    documents: DataFrame,
    target: Table,
    quarantine_path: str,
    follower_rule: str = "exact",
) -> None:
    """Overwrite the serving table with the cleaned usable documents and quarantine the rest.

    The load is stateless, so rerunning it recovers from a partial failure.
    """
    decoded_df = decode(documents, "body").withColumns(
        {"status": message_status(), "body": when(~is_usable(), col("body"))}
    )
    with cached(decoded_df):
        rejected_documents_table(documents.sparkSession, quarantine_path).replace(
            decoded_df.where(~is_usable())
        )
        target.replace(
            select_serving_columns(
                clean_events(decoded_df.where(is_usable()), follower_rule)
            )
        )


def rebuild_serving(
    raw_events: DataFrame, target: Table, follower_rule: str = "exact"
) -> None:
    """Overwrite the serving table with the latest cleaned event for each post."""
    target.replace(select_serving_columns(get_latest_posts(raw_events, follower_rule)))


class IncrementalServingTable:
    """A serving table that upserts new events without a full rebuild.

    Rows keep their envelope so that an older event never overwrites a newer one. Their ``action``
    is ``kept`` if unchanged since the last rebuild, or ``inserted`` or ``updated`` after a merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SERVING_SCHEMA}, {ENVELOPE_SCHEMA}, action string"
        self._table = UpsertTable(spark, path, schema, ["unique_id"])

    def rebuild(self, raw_events: DataFrame) -> None:
        """Rebuild the whole table from the archived events."""
        self._table.replace(
            get_latest_posts(raw_events).withColumn("action", lit("kept"))
        )

    def merge(self, events: DataFrame) -> None:
        """Atomically upsert cleaned events, writing only the changed rows."""
        existing_df = self._table.read().select(
            "unique_id",
            struct(*ENVELOPE_COLUMNS).alias("stored"),
            col("action").alias("last_action"),
        )
        existed_at_rebuild = col("last_action").isin("kept", "updated")
        with cached(
            latest_per_key(
                select_serving_columns(events, *ENVELOPE_COLUMNS), ["unique_id"]
            )
        ) as latest_events:
            self._table.append(
                lookup_join(latest_events, existing_df, "unique_id")
                .where(isnull("stored") | (struct(*ENVELOPE_COLUMNS) > col("stored")))
                .withColumn(
                    "action", when(existed_at_rebuild, "updated").otherwise("inserted")
                )
            )
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current row for each post."""
        return self._table.read()
