"""Join strategies that mitigate key skew or avoid shuffling a large table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from postflow.functions.literals import typed_literal
from postflow.session import hot_key_rows, get_shuffle_partitions
from postflow.workspace import materialize, materialize_counted

# Caps the keys collected and broadcast. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Hot key detection samples about this many rows per salt bucket (one task's worth of rows).
SAMPLES_PER_SALT = 50
# Maximum salts per shuffle partition. More would only replicate a hot key's lookup rows further.
SALTS_PER_PARTITION = 4
# Limits a broadcast of 64-bit hashes to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
# Joining two blocks of this many rows produces about 16,000 pairs.
TILE_SIZE = 128
# With 64-bit words, these give the Bloom filter a false positive rate of about 1 in 2,000.
KEYS_PER_WORD = 2
BITS_PER_KEY = 6
# Limits a broadcast of full keys, such as digests, to tens of megabytes.
MAX_BROADCAST_FALSE_MATCHES = 200_000

_SALT_COL = "_salt"


class Salting:
    """Detects a fact table's hot keys once, for reuse across salted joins with lookup tables.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated by the
    join key, as most lookups are. Instead, a hot key's fact rows are salted with a hash of
    ``spread_by``, and its lookup rows are replicated for each salt. Without hot keys, a regular
    join is used. Pass ``n_facts``, if known, to skip hot key detection for small tables.
    """

    def __init__(
        self,
        facts: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        n_facts: int | None = None,
    ):
        self._on = list(on)
        self._spread_by = list(spread_by)
        self._n_tasks = get_shuffle_partitions(facts.sparkSession)
        if n_facts is not None:
            self._n_tasks = min(
                self._n_tasks, n_facts // hot_key_rows(facts.sparkSession) + 1
            )
        self._hot_keys = _find_hot_keys(facts, on) if self._n_tasks > 1 else []

    @classmethod
    def from_counts(
        cls, counts: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> "Salting":
        """Detect hot keys from a precomputed ``count`` per key, avoiding a fact table scan."""
        salting = cls(counts, on, spread_by, n_facts=0)
        salting._n_tasks = get_shuffle_partitions(counts.sparkSession)
        rows_per_salt = hot_key_rows(counts.sparkSession)
        max_salts = lit(SALTS_PER_PARTITION * salting._n_tasks)
        n_salts = least(ceil(col("count") / rows_per_salt), max_salts)
        hot_keys = counts.where(col("count") > rows_per_salt).orderBy(desc("count"))
        n_salts_by_hash = dict(
            hot_keys.select(xxhash64(*on), n_salts).head(MAX_HOT_KEYS)
        )
        salting._hot_keys = [
            {"_hot_key": key, "_n_salts": n} for key, n in n_salts_by_hash.items()
        ]
        return salting

    def partitioned(self, facts: DataFrame) -> DataFrame:
        """Partition and sort ``facts`` for :meth:`join`. If cached, neither step is repeated."""
        keys = [*self._on, _SALT_COL] if self._hot_keys else self._on
        return (
            self._divided(facts)
            .repartition(self._n_tasks, *keys)
            .sortWithinPartitions(*keys)
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return the same rows as ``facts.join(lookup, on, how)``, salting any hot keys."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the repeated lookup rows")
        if not self._hot_keys:
            return facts.join(lookup, self._on, how)
        all_salts = expr("explode(sequence(0, coalesce(_n_salts, 1) - 1))")
        replicated = self._with_salt(lookup, all_salts)
        return (
            self._divided(facts)
            .join(replicated, [*self._on, _SALT_COL], how)
            .drop(_SALT_COL)
        )

    def _divided(self, facts: DataFrame) -> DataFrame:
        if not self._hot_keys or _SALT_COL in facts.columns:
            return facts
        n_salts = coalesce("_n_salts", lit(1))
        return self._with_salt(facts, pmod(xxhash64(*self._spread_by), n_salts))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        entries = typed_literal(
            self._hot_keys, "array<struct<_hot_key bigint, _n_salts bigint>>"
        )
        hot_keys = broadcast(rows.sparkSession.range(1).select(inline(entries)))
        joined = rows.join(hot_keys, xxhash64(*self._on) == col("_hot_key"), "left")
        return joined.select(*rows.columns, salt.alias(_SALT_COL))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    n_facts: int | None = None,
) -> DataFrame:
    """Run a single join with :class:`Salting`. This adds a scan of the keys of ``facts``."""
    return Salting(facts, on, spread_by, n_facts).join(facts, lookup, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: tuple[str, str],
    side: int = TILE_SIZE,
) -> DataFrame:
    """Run a many-to-many inner join that handles skew on both sides, scanning each several times.

    On each side, a key's rows are split into blocks of about ``side`` rows by hashing that side's
    column in ``spread_by``. Each pair of blocks is then joined independently.
    """

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(ceil(count("*") / side).alias(f"_n_{name}"))

    sizes = materialize(
        count_blocks(left, "left").join(count_blocks(right, "right"), key),
        "join-blocks",
    )
    tile_keys = [key, "_left", "_right"]

    def assign_tiles(
        rows: DataFrame, column: str, this_side: str, other_side: str
    ) -> DataFrame:
        return (
            salted_join(rows, sizes, [key], [column])
            .withColumn(
                f"_{this_side}",
                pmod(xxhash64(column, lit(this_side)), f"_n_{this_side}"),
            )
            .withColumn(
                f"_{other_side}", expr(f"explode(sequence(0L, _n_{other_side} - 1))")
            )
            .drop("_n_left", "_n_right")
            .repartition(get_shuffle_partitions(rows.sparkSession), *tile_keys)
        )

    left_tiles = assign_tiles(left, spread_by[0], "left", "right")
    return left_tiles.join(
        assign_tiles(right, spread_by[1], "right", "left"), tile_keys
    ).drop(*tile_keys[1:])


def lookup_join(changes: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Left join ``changes`` to a much larger table. ``changes`` is scanned several times.

    If ``changes`` is small, its key hashes are broadcast so that only matching rows of ``existing``
    are shuffled. Join keys must be unique on each side.
    """
    if changes.count() <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(changes.select(xxhash64(*keys).alias("_wanted")))
        existing = existing.join(
            key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi"
        )
    return changes.join(existing, list(keys), "left")


@dataclass(frozen=True)
class KeyMatches:
    """A table's :class:`BloomKeyFilter` result: whether any key matches, and false positives."""

    any_listed: bool
    false_keys: DataFrame
    n_false: int


class BloomKeyFilter:
    """Splits wide tables by a key set too large to broadcast, without shuffling their rows.

    ``keys`` must have one column and is scanned several times. A bounded-size Bloom filter of it is
    broadcast. Only the distinct keys that pass the filter are joined with ``keys`` to identify
    false positives, so the result is exact. If there are too many false positives to broadcast,
    only the rows that pass the filter are shuffled. Pass ``n_keys``, if known, to skip a count.
    """

    def __init__(self, keys: DataFrame, n_keys: int | None = None):
        (self._key,) = keys.columns
        self._keys = keys
        n_keys = keys.count() if n_keys is None else n_keys
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
        self._word = pmod(shiftright("_hash", 6 * BITS_PER_KEY), lit(n_words))
        bit_positions = (
            f"int(shiftright(_hash, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
        )
        self._bits = expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        by_word = keys.withColumn("_hash", xxhash64(self._key)).groupBy(
            self._word.alias("_word")
        )
        self._filter = materialize(
            by_word.agg(bit_or(self._bits).alias("_bits")), "key-filter"
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter, including false positives."""
        return self._marked(rows).where(self._passes()).select(*rows.columns)

    def match(self, *tables: DataFrame) -> list[KeyMatches]:
        """Return each table's matches, using one scan of their keys and one join to the key set."""
        key = self._key
        flags = [f"_in_{n}" for n in range(len(tables))]
        keys = (
            rows.select(key, lit(n).alias("_table")) for n, rows in enumerate(tables)
        )
        observation = Observation()
        unmatched = (
            self.passing(reduce(lambda acc, df: acc.union(df), keys))
            .groupBy(key)
            .agg(
                *(
                    bool_or(col("_table") == n).alias(flag)
                    for n, flag in enumerate(flags)
                )
            )
            .join(self._keys.withColumn("_listed", lit(True)), key, "left")
            .observe(
                observation,
                *(count_if(col(f) & col("_listed")).alias(f) for f in flags),
            )
            .where(isnull("_listed"))
        )
        false_positives = materialize_counted(
            unmatched, "false-matches", **{f: count_if(f) for f in flags}
        )
        match_counts = observation.get
        return [
            KeyMatches(
                match_counts[flag] > 0,
                false_positives.rows.where(flag).select(key),
                false_positives.measures[flag],
            )
            for flag in flags
        ]

    def split(
        self,
        rows: DataFrame,
        spread_by: Sequence[str],
        matches: KeyMatches | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into matched (semi join) and unmatched (anti join) rows.

        ``rows`` must be deterministic because its keys are scanned up front. If :meth:`match` has
        already scanned them, pass its result as ``matches``.
        """
        key, columns = self._key, rows.columns
        matches = matches or self.match(rows)[0]
        probed = self._marked(rows)
        passes_filter = self._passes()

        if matches.n_false <= MAX_BROADCAST_FALSE_MATCHES:
            false_positives = broadcast(
                matches.false_keys.withColumn("_false", lit(True))
            )
            joined = probed.join(false_positives, key, "left")
            is_match = passes_filter & isnull("_false")
            return joined.where(is_match).select(*columns), joined.where(
                ~is_match
            ).select(*columns)

        candidates = self.passing(rows)
        salting = Salting(candidates, [key], spread_by)
        matched = salting.join(candidates, matches.false_keys, "left_anti").select(
            *columns
        )
        false_positive_rows = salting.join(candidates, matches.false_keys, "left_semi")
        return matched, probed.where(~passes_filter).select(*columns).unionByName(
            false_positive_rows
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_hash", xxhash64(self._key))
        return hashed.join(broadcast(self._filter), self._word == col("_word"), "left")

    def _passes(self) -> Column:
        return isnotnull(self._key) & col("_bits").bitwiseAND(self._bits).eqNullSafe(
            self._bits
        )


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching rows with a hot key, so they can be processed separately."""
    hashes = [entry["_hot_key"] for entry in _find_hot_keys(rows, on)]
    return xxhash64(*on).isin(hashes) if hashes else lit(False)


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> list[dict[str, int]]:
    """Return the hash of each hot key and the number of salts it needs.

    These are estimated from a sample, which only affects partitioning, never the join result.
    """
    rows_per_salt = hot_key_rows(facts.sparkSession)
    sampled_per_salt = min(SAMPLES_PER_SALT, rows_per_salt)
    max_salts = lit(SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession))
    hot_keys = (
        facts.select(xxhash64(*on).alias("_hot_key"))
        .sample(sampled_per_salt / rows_per_salt, seed=1)
        .groupBy("_hot_key")
        .agg(least(ceil(count("*") / sampled_per_salt), max_salts).alias("_n_salts"))
        .where("_n_salts > 1")
        .orderBy(desc("_n_salts"))
    )
    return [row.asDict() for row in hot_keys.head(MAX_HOT_KEYS)]
