"""Pipeline from raw documents to packed training sequences, built on ``postflow.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``: a SparkSession, the previous stage's output, and the
data directory. Every stage except the last preserves its input columns and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from postflow.llm import plans
from postflow.llm.jaccard_join import JaccardJoin
from postflow.llm.line_dedup import deduplicate_lines
from postflow.llm.storage import store
from postflow.llm.tasks import unique_column_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled texts in ``sf_dir``.

    Each row is scored independently on its text. Null text is treated as empty.
    """
    score_col = unique_column_name(docs, "score")
    scored = plans.quality_model(spark, sf_dir).score(docs, score_col)
    return scored.where(col(score_col) >= plans.QUALITY_THRESHOLD).drop(score_col)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no lines.

    Text that was already null or blank is unchanged. ``n_chars`` is recomputed for modified text.
    """
    count_col = unique_column_name(docs, "n_lines")
    removed_col = unique_column_name(docs, "removed_lines")
    cleaned = deduplicate_lines(
        docs, count_column=count_col, removed_column=removed_col
    )
    is_changed = size(removed_col) > 0
    if "n_chars" in docs.columns:
        length = when(is_changed, F.length("text")).otherwise(col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.where(~is_changed | (size(removed_col) < col(count_col))).drop(
        count_col, removed_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Rows with null or blank text or a null id are kept. Rows sharing an id are deduplicated.
    """
    return JaccardJoin(docs).one_of_each_group()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, treating null text as empty."""
    return plans.pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name).rows
    return docs
