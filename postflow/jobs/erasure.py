"""Erase profiles' posts from the archive, the document store and the serving tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, isnotnull, sha2

from postflow.functions.fields import document_key
from postflow.operators.cleaning import PLACEHOLDERS
from postflow.operators.decoding import decode
from postflow.operators.joins import BloomKeyFilter, KeyMatches, salted_join
from postflow.schema import EVENT_FIELDS
from postflow.sources.tables import ParquetTable
from postflow.sources.topics import Topic
from postflow.workspace import materialize, materialize_counted, work_scope


def erase_profiles(
    requests: DataFrame,
    topic: Topic,
    archive: ParquetTable,
    documents: ParquetTable,
    serving_tables: Sequence[ParquetTable],
    ledger_path: str,
) -> list[str]:
    """Apply erasure requests (``poster_name``, ``requested_at``) to all the given stores.

    A request matches its profile's events and documents up to and including ``requested_at``; empty
    and placeholder names match nothing. If a post matches anywhere, including on the topic, all its
    rows are deleted regardless of poster or timestamp. A document is also deleted if it matches a
    request directly or is stored under a matched post's key.

    The serving tables have no poster column, and matches cannot be recomputed once the archived
    rows are deleted. Digests of the matched posts are therefore written to ``ledger_path`` first,
    so a rerun can finish an interrupted erasure. Each store is replaced atomically, and only if it
    has rows to delete.

    Earlier versions written by these table instances are then deleted. A job never deletes another
    run's output, so the paths of any other versions are returned: the erasure is only complete
    once the caller has removed them.
    """
    spark = requests.sparkSession
    ledger = ParquetTable(spark, ledger_path, "post string")
    with work_scope(spark):
        owner_columns = ("unique_id", "poster_name")
        document_owners = decode(documents.read(), "body", fields=owner_columns).select(
            "object_key", *owner_columns, col("modified_at").alias("ingested_at")
        )
        document_owners = materialize(document_owners, "document-owners")
        event_columns = (*owner_columns, "ingested_at")
        topic_events = decode(topic.read(), "payload", fields=owner_columns).select(
            *event_columns
        )
        events = archive.read().select(*event_columns).union(topic_events)
        all_records = document_owners.unionByName(events, allowMissingColumns=True)
        matched_records = _match_erasure_requests(
            all_records, _get_erasure_cutoffs(requests)
        ).select("unique_id", "object_key")
        matched_records = materialize(matched_records, "claims")
        post_digests = matched_records.select(_post_digest().alias("post")).dropna()
        ledger.append(post_digests.distinct().join(ledger.read(), "post", "left_anti"))
        ledger.compact()
        bloom_filter = BloomKeyFilter(ledger.read())

        def split_by_ledger(df: DataFrame, matches: KeyMatches) -> list[DataFrame]:
            salt_columns = [
                name for name in df.columns if name not in (*EVENT_FIELDS, "post")
            ]
            return [
                part.drop("post")
                for part in bloom_filter.split(df, salt_columns, matches)
            ]

        tables = (*serving_tables, archive)
        table_dfs = [
            table.read().withColumn("post", _post_digest()) for table in tables
        ]
        post_and_key_digests = array_distinct(
            array(_post_digest(), sha2("object_key", 256))
        )
        document_digests = document_owners.withColumn(
            "post", explode(post_and_key_digests)
        )
        *table_matches, document_matches = bloom_filter.match(
            *table_dfs, document_digests
        )
        for table, df, matches in zip(tables, table_dfs, table_matches):
            if matches.any_listed:
                _, retained_df = split_by_ledger(df, matches)
                table.replace(retained_df)

        documents_in_ledger, _ = split_by_ledger(document_digests, document_matches)
        keys_to_delete = matched_records.select("object_key").union(
            documents_in_ledger.select("object_key")
        )
        keys_to_delete = materialize_counted(
            keys_to_delete.where(isnotnull("object_key")), "erased-documents"
        )
        if keys_to_delete.count:
            _, retained_df = BloomKeyFilter(
                keys_to_delete.rows, keys_to_delete.count
            ).split(documents.read(), ["modified_at"])
            documents.replace(retained_df)

    stores = (*serving_tables, archive, documents)
    for table in stores:
        table.release_hidden()
    return [path for table in stores for path in table.hidden_paths()]


def _get_erasure_cutoffs(requests: DataFrame) -> DataFrame:
    valid_requests = requests.where(
        ~col("poster_name").isin("", *PLACEHOLDERS["poster_name"])
    )
    return valid_requests.groupBy("poster_name").agg(
        F.max("requested_at").alias("deadline")
    )


def _match_erasure_requests(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the rows ingested at or before their poster's erasure cutoff.

    ``df`` is scanned once, and only rows that pass the Bloom filter are materialized and joined.
    """
    requesters = materialize_counted(cutoffs, "erasure-deadlines")
    bloom_filter = BloomKeyFilter(
        requesters.rows.select("poster_name"), requesters.count
    )
    candidates = materialize_counted(bloom_filter.passing(df), "likely-claims")
    salt_columns = ["unique_id", "ingested_at"]
    joined_df = salted_join(
        candidates.rows,
        requesters.rows,
        ["poster_name"],
        salt_columns,
        n_facts=candidates.count,
    )
    return joined_df.where(col("ingested_at") <= col("deadline")).drop("deadline")


def _post_digest() -> Column:
    """Return a post's digest, which is the SHA-256 of its document key."""
    return sha2(document_key("unique_id"), 256)
