"""Line-level deduplication of a corpus, by exact match or word-level edit distance.

Near-duplicates are found by joining on deletion neighbourhoods (Mor and Fraenkel, "A Hash Code
Method for Detecting and Correcting Spelling Errors", 1982). All lines that share a variant are
near-duplicates of each other, so each is paired only with the earliest one, which avoids generating
every pair in a group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from postflow.llm.arrays import lengths_to_offsets
from postflow.llm.neighbourhoods import segment_keys, variant_keys, within_edit_distance
from postflow.llm.storage import eager_shuffle_cleanup, spread_join, store
from postflow.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    text_bytes,
    text_slices,
    unique_column_name,
)
from postflow.llm.words import split_words
from postflow.operators.positions import NumberedRows, number_rows
from postflow.operators.ranking import top_k
from postflow.workspace import MaterializedFrame

# Ids may be null or duplicated, so the document key also includes a hash of the text.
_DOCUMENT_KEY_COLUMNS = ("id", "version")
_LINE_KEY_COLUMNS = (*_DOCUMENT_KEY_COLUMNS, "line")
_MAX_ID = (1 << 63) - 1
_KEYS_PER_BATCH = 1 << 18
_ESTIMATED_VARIANTS_PER_LINE = 100
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int32(), "removed_lines": pa.list_(pa.int32())}
)


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 8,
    count_column: str = "n_lines",
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Remove lines from each ``text`` that duplicate an earlier line in any document.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Two lines are
    duplicates if they are equal after trimming whitespace, or if both have at least ``min_words``
    words and differ by at most ``max_edits`` word insertions, deletions or substitutions. The
    earlier line may itself be a duplicate. Matching is case-sensitive; blank lines are always kept.

    All rows and columns are returned. Two columns are added, replacing any with the same names:
    ``count_column`` holds the original number of non-blank lines, and ``removed_column`` the
    zero-based numbers of the removed lines. A null text stays null, and a text with all its lines
    removed becomes blank. Null ids sort last, and ties on id are broken by a hash of the text. Rows
    with the same id and text are treated as one document and get the same result. Texts and lines
    are never truncated.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = documents.select(*_document_key(), text_bytes())
    lines = _fingerprint_lines(texts, max_edits, min_words)
    distinct_lines = store(
        top_k(lines, ["digest"], _LINE_KEY_COLUMNS, 1).select(
            *_LINE_KEY_COLUMNS, "segments"
        ),
        "lines",
    )
    retained_lines = distinct_lines.rows.select(*_LINE_KEY_COLUMNS)
    if max_edits:
        candidates = _find_candidate_lines(distinct_lines, texts)
        retained_lines = retained_lines.join(
            _find_near_duplicate_lines(candidates, max_edits),
            list(_LINE_KEY_COLUMNS),
            "left_anti",
        )
    return _rewrite_documents(documents, retained_lines, count_column, removed_column)


def _document_key() -> tuple[Column, Column]:
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return sort_id.alias("id"), xxhash64("text").alias("version")


def _fingerprint_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Compute a 128-bit ``digest`` for each non-blank line, and ``segments`` for long lines."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows, chunk in text_slices(batch["text"]):
                non_blank_lines = [
                    (row, line_number, stripped)
                    for row, text in enumerate(chunk, rows.start)
                    for line_number, line in enumerate(text.split(b"\n"))
                    if (stripped := line.strip())
                ]
                if not non_blank_lines:
                    continue
                row_indices, line_numbers, lines = zip(*non_blank_lines)
                yield (
                    batch.select(_DOCUMENT_KEY_COLUMNS)
                    .take(list(row_indices))
                    .append_column("line", pa.array(line_numbers, pa.int32()))
                    .append_column(
                        "digest", pa.array(map(xxhash.xxh3_128_digest, lines))
                    )
                    .append_column("segments", compute_segment_keys(lines))
                )

    def compute_segment_keys(lines: tuple[bytes, ...]) -> pa.ListArray:
        words = split_words(lines)
        has_min_words = np.diff(words.offsets) >= min_words
        starts = words.offsets[:-1][has_min_words]
        ends = words.offsets[1:][has_min_words]
        keys = segment_keys(words.hashes, starts, ends, max_edits).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_min_words * keys.shape[1]), keys.ravel()
        )

    schema = (
        "id bigint, version bigint, line int, digest binary, segments array<bigint>"
    )
    return map_batches(texts, fingerprint_batches, schema).withColumn(
        "segments", array_distinct("segments")
    )


def _find_candidate_lines(
    distinct_lines: MaterializedFrame, texts: DataFrame
) -> NumberedRows:
    """Return distinct lines that may be near-duplicates, with their ``content`` and ``position``.

    Variants of the remaining lines cannot match another line, so filtering them out does not affect
    the result. It reduces the join from two keys per word in the corpus to a few per line.
    """
    keys = distinct_lines.rows.select(
        *_LINE_KEY_COLUMNS, explode("segments").alias("segment")
    )
    shared_segments = (
        keys.groupBy("segment").count().where("count > 1").select("segment")
    )
    candidates = (
        spread_join(
            keys,
            shared_segments,
            ["segment"],
            _LINE_KEY_COLUMNS,
            2 * distinct_lines.count,
            "left_semi",
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("line").alias("lines"))
    )

    def extract_lines(batches: Batches) -> Batches:
        for batch in batches:
            for rows, chunk in text_slices(batch["text"]):
                line_numbers = batch["lines"][rows]
                split_texts = zip(
                    (text.split(b"\n") for text in chunk), line_numbers.to_pylist()
                )
                contents = [
                    lines[index] for lines, indices in split_texts for index in indices
                ]
                row_indices = np.repeat(
                    np.arange(rows.start, rows.stop), line_numbers.value_lengths()
                )
                yield (
                    batch.select(_DOCUMENT_KEY_COLUMNS)
                    .take(row_indices)
                    .append_column("line", line_numbers.flatten())
                    .append_column("content", pa.array(contents, pa.binary()))
                )

    deduped_texts = top_k(texts, _DOCUMENT_KEY_COLUMNS, ["id"], 1).drop("rank")
    schema = "id bigint, version bigint, line int, content binary"
    with eager_shuffle_cleanup(texts.sparkSession):
        return number_rows(
            map_batches(
                deduped_texts.join(candidates, list(_DOCUMENT_KEY_COLUMNS)),
                extract_lines,
                schema,
            ),
            _LINE_KEY_COLUMNS,
        )


def _find_near_duplicate_lines(lines: NumberedRows, max_edits: int) -> DataFrame:
    """Join each line to the earliest line sharing a variant, then verify the edit distance."""
    variants = _generate_variants(lines.rows, max_edits)
    earliest = (
        variants.groupBy("variant")
        .agg(F.min("position").alias("earlier"), F.max("position").alias("latest"))
        .where("earlier < latest")
    )
    n_variants = lines.count * _ESTIMATED_VARIANTS_PER_LINE
    matches = spread_join(
        variants, earliest.drop("latest"), ["variant"], ["position"], n_variants
    )
    pairs = store(
        matches.where("earlier < position").drop("variant").distinct(), "line-pairs"
    )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            line_pairs = zip(
                batch["content"].to_pylist(), batch["original"].to_pylist()
            )
            is_duplicate = [
                within_edit_distance(line.split(), original.split(), max_edits)
                for line, original in line_pairs
            ]
            yield batch.select(_LINE_KEY_COLUMNS).filter(is_duplicate)

    originals = lines.rows.selectExpr("position AS earlier", "content AS original")
    paired_lines = pairs.rows.join(lines.rows, "position")
    with_originals = spread_join(
        paired_lines, originals, ["earlier"], ["position"], pairs.count
    )
    return map_batches(
        with_originals, verify_pairs, "id bigint, version bigint, line int"
    )


def _generate_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    def build_batch(
        key_chunks: list[np.ndarray], line_positions: list[int]
    ) -> pa.RecordBatch:
        positions = np.repeat(line_positions, [len(chunk) for chunk in key_chunks])
        return pa.record_batch(
            {"variant": np.concatenate(key_chunks).view("i8"), "position": positions}
        )

    def emit_variants(batches: Batches) -> Batches:
        key_chunks, line_positions, n_keys = [], [], 0
        for position, words in _iter_hashed_lines(batches):
            for keys in variant_keys(words, max_edits):
                key_chunks.append(keys)
                line_positions.append(position)
                n_keys += len(keys)
                if n_keys >= _KEYS_PER_BATCH:
                    yield build_batch(key_chunks, line_positions)
                    key_chunks, line_positions, n_keys = [], [], 0
        if key_chunks:
            yield build_batch(key_chunks, line_positions)

    return map_batches(
        lines.select("position", "content"),
        emit_variants,
        "variant bigint, position bigint",
    )


def _iter_hashed_lines(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for rows, contents in text_slices(batch["content"]):
            yield from zip(
                batch["position"][rows].to_pylist(), split_words(contents).by_text()
            )


def _rewrite_documents(
    documents: DataFrame,
    retained_lines: DataFrame,
    count_column: str,
    removed_column: str,
) -> DataFrame:
    def keep_lines(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, line_numbers in columns:
            for rows, chunk in text_slices(texts):
                results = map(_keep_lines, chunk, line_numbers[rows].to_pylist())
                yield pa.array(list(results), _REWRITE_RESULT_TYPE)

    temp_name = unique_column_name(documents, "kept")
    lines_by_document = retained_lines.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_list("line").alias("lines")
    )
    temp_struct = col(temp_name)
    doc_id, doc_version = _document_key()
    joined = documents.join(
        store(lines_by_document, "kept-lines").rows.select(
            struct("*").alias(temp_name)
        ),
        (doc_id == temp_struct.id) & (doc_version == temp_struct.version),
        "left",
    )
    result_type = "text binary, n_lines int, removed_lines array<int>"
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    rewrite_udf = make_arrow_udf(
        documents.sparkSession, keep_lines, result_type
    ).asNondeterministic()
    output_columns = {
        "text": when(col("text").isNotNull(), temp_struct.text.cast("string")),
        count_column: temp_struct.n_lines,
        removed_column: temp_struct.removed_lines,
    }
    rewritten = joined.withColumn(
        temp_name, rewrite_udf(text_bytes(), temp_struct.lines)
    )
    return rewritten.withColumns(output_columns).drop(temp_name)


def _keep_lines(text: bytes, numbers: list[int] | None) -> tuple[bytes, int, list[int]]:
    retained_numbers = set(numbers or ())
    output_lines = []
    removed_numbers = []
    for line_number, line in enumerate(text.split(b"\n")):
        if line_number in retained_numbers or not line.strip():
            output_lines.append(line)
        else:
            removed_numbers.append(line_number)
    return (
        b"\n".join(output_lines),
        len(retained_numbers) + len(removed_numbers),
        removed_numbers,
    )
