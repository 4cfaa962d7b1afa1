"""Joins that stay parallel when the data is skewed towards one book, currency or category."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import with_period
from cuadre.schemas import BOOK_MONTH_KEYS

# The prefilter bitmap has at most 2^18 64-bit words. A million keys give a false positive rate of about 1 in 17.
_PREFILTER_ADDRESS_BITS = 18


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key. Null keys match; ``libro_id`` is assumed non-null.

    No join hint is used, because every lookup table grows with the number of books. Spark broadcasts
    ``lookup`` if it is small enough; otherwise adaptive query execution (AQE) splits skewed partitions. AQE
    can do so only when both inputs come directly from a shuffle, which is not the case if ``lookup`` was just
    grouped on the join keys. A null-safe comparison on one of the keys forces that shuffle.
    """
    if how == "inner":
        # Spark may broadcast either input of an inner join, and it underestimates narrow scans of highly
        # compressed data. Use a left join and drop unmatched rows with inline, so only the lookup can be broadcast.
        values = F.struct(*(name for name in lookup.columns if name not in keys))
        joined = lookup_join(
            rows, lookup.select(*keys, values.alias("_match")), keys, "left"
        )
        return joined.select(
            *rows.columns, F.inline(F.when(all_not_null("_match"), F.array("_match")))
        )

    aliases = {key: f"_side_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(aliases[key]))
        for key in keys
        if key != "libro_id" or len(keys) == 1
    ]
    if "libro_id" in keys:
        # Plain equality lets Spark push a later filter on the book down to the scans of both inputs.
        conditions.insert(0, F.col("libro_id") == F.col(aliases["libro_id"]))
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches in ``lookup``.

    Only the possible matches then need a join. The ``keys`` are broadcast as a single-hash Bloom filter,
    whose size is bounded regardless of the number of keys. Null keys match.
    """

    def hash_to_bit(*values: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*values)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.shiftrightunsigned(key_hash, 64 - _PREFILTER_ADDRESS_BITS), bit_mask

    word_index, bit_mask = hash_to_bit(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = hash_to_bit(*keys)
    probed = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left").drop(
        "_word"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).drop("_bits"), probed.filter(~might_match).drop(
        "_bits"
    )


def rows_within(
    rows: DataFrame, periods: DataFrame, keys: Sequence[str] = BOOK_MONTH_KEYS
) -> DataFrame:
    """Return the rows whose book and ``fecha`` fall in one of the ``periods`` (book months by default)."""
    return lookup_join(with_period(rows), periods, keys, "left_semi").drop(
        "anio", "mes"
    )


def rows_outside(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Return the rows outside the given book ``months``, including rows with a null date."""
    return lookup_join(with_period(rows), months, BOOK_MONTH_KEYS, "left_anti").drop(
        "anio", "mes"
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each distinct key and time in ``rows`` to the latest ``history`` row at or before that time.

    ``history`` must have one row per key and non-null time. The inputs are unioned and forward-filled in one
    window pass to avoid a range join. Times are days or months, which bounds the number of rows per key.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, time_column)
    ]
    timeline = union_all(
        [
            history.select(
                *keys,
                time_column,
                F.struct(*value_columns).alias("known"),
                F.lit(False).alias("is_point"),
            ),
            rows.select(*keys, time_column)
            .distinct()
            .withColumn("is_point", F.lit(True)),
        ]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_column, "is_point")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "known", F.last("known", ignorenulls=True).over(window)
    )
    return forward_filled.filter("is_point").select(*keys, time_column, "known.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
