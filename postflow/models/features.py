"""Feature extraction that encodes post content as fixed-size sparse vectors."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    desc,
    floor,
    from_json,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from postflow.functions.fields import tags

TOKENS_COL = "tokens"
# MLlib requires an iteration limit. With this value, only the tolerance stops training.
UNBOUNDED_MAX_ITER = (1 << 31) - 1


def get_top_categories(df: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` categories, ordered by descending row count."""
    counts = df.where(isnotnull("category")).groupBy("category").count()
    return [
        row.category for row in counts.orderBy(desc("count"), "category").head(limit)
    ]


def word_tokens() -> Column:
    """Tokenize the full title and description into lowercase words, in any Unicode script."""
    text = lower(concat_ws(" ", "title", "description"))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def tag_tokens() -> Column:
    """Return the tags, prefixed with ``#`` to distinguish them from word tokens."""
    prefixed = transform(tags("tag_list"), lambda tag: concat(lit("#"), tag))
    return coalesce(prefixed, array())


def value_tokens(*fields: str) -> Column:
    """Return one ``field=value`` token per field, or just the field name if the value is null."""
    return array(*(concat_ws("=", lit(field), field) for field in fields))


def size_bucket_token(name: str, size: Column) -> Column:
    """Return a log-scale bucket token (three buckets per doubling), or ``name`` for a null size."""
    return concat_ws("~", lit(name), floor(3 * log2(size + 1)))


def build_token_hasher(n_features: int) -> HashingTF:
    """Build a feature hasher. It needs no vocabulary, so model size does not grow with the data."""
    return HashingTF(
        inputCol=TOKENS_COL, outputCol="features", numFeatures=n_features, binary=True
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib vector from ascending ``indices``, via JSON as SQL has no constructor."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(column.alias(name) for name, column in fields.items()))
    return from_json(to_json(array(vector)), ArrayType(VectorUDT()))[0]
