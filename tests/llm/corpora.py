"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE two",
    "Größe ÉTÉ 漢字 🙂 no\xa0break wide\u3000 \x00 nul \x1c\x85 end  \n\n  ",
    "it's we'll <|endoftext|> 12,345.67 ((x)) \r\n",
    "x" * 5000,
]
TEXT_STRATEGY = st.text() | st.text(
    " \n\t\r\x1c\x85\xa0\u1680\u2003\u3000athe1.,'s«é漢🙂—"
)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate words from a long-tailed distribution: a few are common and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_deleted] = [
            f"e{rng.randrange(10**6)}"
        ] * n_inserted
    return words


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``extra_columns`` set to ``"extra"``."""
    documents_df = spark.createDataFrame(
        list(rows), "doc_id bigint, text string"
    ).coalesce(3)
    return with_extra_columns(documents_df, *extra_columns)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in names))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def assert_matches_statement(
    result_df: DataFrame, data_dir: str, statement: str
) -> None:
    """Assert that the result is non-empty and matches a DuckDB query on that query's columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    actual = result_df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types and len(actual)
    assert_same_rows(collect_rows(actual), collect_rows(expected))
