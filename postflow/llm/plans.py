"""Query plans that run the corpus operators on a data directory with production parameters.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``),
``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``, ``html``), each a
Parquet file or directory named ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    exists,
    floor,
    lit,
    sha2,
    size,
    transform,
)

from postflow.llm import byte_bpe, packing, url_filter
from postflow.llm.exact_search import exact_top_k
from postflow.llm.jaccard_join import JaccardJoin
from postflow.llm.kneser_ney import LanguageModel
from postflow.llm.line_dedup import deduplicate_lines
from postflow.llm.multi_index import MultiIndex
from postflow.llm.quality import QualityModel
from postflow.llm.resharding import Shards, row_size
from postflow.llm.shingles import Similarity
from postflow.llm.spans import tokenizer_file
from postflow.llm.tasks import text_bytes
from postflow.llm.vectors import Vectors, is_finite
from postflow.sources.messages import repartition_if_needed
from postflow.workspace import new_work_path

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, with enough partitions to use every core."""
    path = f"{data_dir}/{table_name}.parquet"
    return repartition_if_needed(spark.read.parquet(path), path)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or to within one word."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have at least 90% Jaccard similarity."""
    similarity = Similarity(n_words=3, percent=90)
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), similarity
    ).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, n_folds=7)
    model = LanguageModel.train(
        documents.where(~is_held_out), new_work_path(spark, "language-model")
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact top ``k`` neighbours by inner product for every 50th vector.

    Vector components are quantized in steps of 1/256.
    """
    finite_df = read_table(spark, data_dir, "embeddings").where(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    vectors = Vectors.of(finite_df.withColumn("embedding", quantized))
    return exact_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k)


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for every 20th vector.

    Zero vectors are excluded.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = Vectors.of(
        embeddings.where(exists("embedding", lambda value: value != 0))
    )
    queries = vectors.where(col("vec_id") % 20 == 0)
    index = MultiIndex.build(vectors)
    return index.search(queries, k, index.depth_for_recall(queries, k))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked using ``URL_RULES`` and their declared URL aliases."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(
        pages, rules, url_filter.extract_declared_links(pages)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Reshard the documents to near-equal byte sizes and return each row's shard assignment."""
    source = Shards.of_files(spark, f"{data_dir}/documents.parquet")
    resharded = source.reshard(
        source.equal_capacities(n_shards), new_work_path(spark, "shards")
    )
    return resharded.read().select(
        "doc_id",
        row_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document chunk."""
    return pack_for_training(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the given documents using the training tokenizer and sequence length."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = packing.DocumentTokenizer.from_file(path)
    return packing.pack_documents(
        documents, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and the decoded text."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    tokenizer = byte_bpe.ByteBpe.from_rank_file(path)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out a fifth of the labels for testing."""
    labels = read_table(spark, data_dir, "labels").where(~_has_held_out_label())
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return QualityModel.train(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def _has_held_out_label() -> Column:
    return _is_in_fold(0, n_folds=5)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
