"""URL filtering with allow and block rules, where blocks propagate to a URL's aliases.

Only DataFrame functions are used, so no Python runs on the executors.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    size,
    split,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from postflow.functions.literals import typed_literal
from postflow.llm import urls
from postflow.llm.storage import find_components, spread_join, store
from postflow.operators.ranking import top_k
from postflow.workspace import MaterializedFrame

# Rule tables up to this size are broadcast. Larger ones use a salted join to handle hot hosts.
MAX_BROADCAST_RULE_BYTES = 32 << 20
_BYTES_PER_ROW = 64


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a short list of rules to the DataFrame that :func:`classify_urls` expects."""
    entries = [rule._asdict() for rule in rules]
    array_type = "array<struct<verdict string, host string, path string>>"
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(entries, array_type))
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refreshes from ``html`` as ``url`` and ``target`` rows."""
    return pages.select(
        "url", explode(urls.extract_alias_urls(col("html"))).alias("target")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_RULE_BYTES,
) -> DataFrame:
    """Classify the ``url`` of each page as allowed or blocked.

    ``rules`` has the columns of :class:`Rule`, with the verdict ``allow`` or ``block``. The
    longest matching rule applies, with ties going to ``allow``. ``links`` has a ``url`` and the
    absolute or relative ``target`` that it redirects to or declares as canonical. URLs that are
    connected by links, in either direction, are aliases of each other.

    A URL that matches a rule gets that rule's verdict, so an explicit ``allow`` takes precedence
    over any blocked alias. Every other URL is blocked if a rule blocks one of its aliases, and is
    allowed otherwise. An ``allow`` does not propagate: a site cannot unblock its mirrors by
    linking to an allowed page.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` (host and path, or null),
    ``verdict``, ``n_aliases``, and ``blocked_alias`` (the smallest one, if it decided the verdict).

    Each row of ``pages`` produces one output row, including duplicates and rows with a null id. A
    URL that is null or has no ``://`` has an empty host and path and no aliases, and is allowed.
    Rules missing a host or verdict and links missing an endpoint are ignored; a rule without a
    path matches any path. Other columns are ignored.
    """
    source = urls.normalize_url(col("url")).alias("source")
    target = urls.resolve(col("url"), col("target")).alias("target")
    edges = store(links.select(source, target).dropna(), "alias-links")
    normalized_df = pages.select(
        "page_id", "url", urls.normalize_url(col("url")).alias("node")
    )
    page_urls = store(
        normalized_df.withColumn("row", monotonically_increasing_id()), "page-addresses"
    )
    endpoints_df = edges.rows.select(explode(array("source", "target")))
    nodes = store(
        page_urls.rows.select("node").union(endpoints_df).dropna().distinct(),
        "addresses",
    )

    best_rules_df = _match_best_rules(nodes, rules, max_broadcast_bytes)
    node_rules_df = find_components(edges).join(best_rules_df, "node", "full")
    aliases = store(
        node_rules_df.withColumn("component", coalesce("component", "node")), "aliases"
    )
    blocked_df = (
        aliases.rows.where("size > 1 AND ruling = 'block'")
        .groupBy("component")
        .agg(F.min("node").alias("blocked_alias"))
    )
    node_status_df = spread_join(
        aliases.rows, blocked_df, ["component"], ["node"], aliases.count, "left"
    )

    blocked_alias = when(
        col("rule").isNull(), substr("blocked_alias", lit(len("://") + 1))
    )
    alias_verdict = when(blocked_alias.isNull(), "allow").otherwise("block")
    return spread_join(
        page_urls.rows, node_status_df, ["node"], ["row"], page_urls.count, "left"
    ).select(
        "page_id",
        "url",
        urls.extract_host(col("url")).alias("host"),
        urls.extract_path(col("url")).alias("path"),
        "rule",
        coalesce("ruling", alias_verdict).alias("verdict"),
        zeroifnull(col("size") - 1).alias("n_aliases"),
        blocked_alias.alias("blocked_alias"),
    )


def _match_best_rules(
    nodes: MaterializedFrame, rules: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return the best ``rule`` and its ``ruling`` for each URL that matches a rule.

    Each URL is joined on every suffix of its host, and then on one path prefix per distinct
    prefix length among that suffix's rules. The work per URL therefore does not grow with the
    number of rules for its host.
    """
    verdict = col("verdict")
    is_valid_verdict = verdict.isin("allow", "block")
    validated_verdict = when(is_valid_verdict, verdict).otherwise(
        raise_error("a rule must allow or block")
    )
    valid_rules_df = rules.where(verdict.isNotNull() & (col("host") != "")).select(
        urls.lowercase_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        validated_verdict.alias("ruling"),
    )
    size_bytes = F.sum(octet_length("suffix") + octet_length("prefix") + _BYTES_PER_ROW)
    max_labels = F.max(size(split("suffix", r"\.")))
    rule_table = store(
        valid_rules_df,
        "url-rules",
        size=zeroifnull(size_bytes),
        depth=coalesce(max_labels, lit(1)),
    )

    def join_rules(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
        if rule_table.measures["size"] <= max_broadcast_bytes:
            return df.join(broadcast(lookup_df), on)
        return spread_join(df, lookup_df, on, ["node"], nodes.count)

    prefix_lengths_df = rule_table.rows.select(
        "suffix", length("prefix").alias("length")
    ).distinct()
    host_suffixes = _host_suffixes(
        urls.extract_host(col("node")), rule_table.measures["depth"]
    )
    suffixes_df = nodes.rows.withColumn("suffix", explode(host_suffixes))
    prefix = left(urls.extract_path(col("node")), col("length")).alias("prefix")
    candidates_df = join_rules(suffixes_df, prefix_lengths_df, ["suffix"]).select(
        "node", "suffix", prefix
    )
    matches_df = join_rules(
        candidates_df, rule_table.rows, ["suffix", "prefix"]
    ).select("node", concat("suffix", "prefix").alias("rule"), "ruling")
    return top_k(
        matches_df, ["node"], [length("rule").desc(), "ruling", "rule"], 1
    ).drop("rank")


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return suffixes of up to ``max_labels`` labels: ``a.b.c`` gives ``c``, ``b.c``, ``a.b.c``."""
    suffixes = (substring_index(host, ".", -n) for n in range(1, max_labels + 1))
    return array_distinct(array(*suffixes))
