"""Left joins for wide rows that are expensive to shuffle, such as rows containing a full document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketloop.llm import steps

# Bloom filter sizing: approximate bits per key, bits per block (64 words), and a block limit that caps it at 32 MB.
BITS_PER_KEY = 64
SHEET_BITS = 64 * 64
MAX_SHEETS = 1 << 16

# Target bytes per salt bucket when splitting a join key's rows across tasks.
BYTES_PER_SALT = 16 << 20

# The bucket size is raised if more keys than this could exceed it, which bounds the broadcast of skewed keys.
MAX_HEAVY_KEYS = 250_000


def sparse_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left join a narrow lookup that matches only some rows, avoiding a shuffle of the unmatched rows.

    A small lookup is broadcast. For a larger one, a single-hash Bloom filter of its join keys is broadcast instead,
    and only rows that pass the filter are shuffled. False positives cost time but do not affect the result. Beyond a
    few hundred million keys the filter saturates and this degrades to a regular join. ``rows`` may be computed twice.
    """
    lookup, metrics = steps.materialize_with_metrics(lookup)
    if metrics["rows"] <= steps.BROADCAST_IDS:
        return rows.join(broadcast(lookup), keys, "left")
    num_blocks = min(-(-metrics["rows"] * BITS_PER_KEY // SHEET_BITS), MAX_SHEETS)
    bit_index = (
        pmod(xxhash64(*keys), lit(num_blocks * SHEET_BITS)).cast("int").alias("place")
    )
    block_sql = f"place div {SHEET_BITS} AS sheet"
    word_sql = "int(place div 64 % 64) AS word"

    by_word = (
        lookup.select(bit_index)
        .selectExpr(block_sql, word_sql, "shiftleft(1L, place % 64) AS bits")
        .groupBy("sheet", "word")
    )
    sparse_blocks = (
        by_word.agg(bit_or("bits").alias("bits"))
        .groupBy("sheet")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
    )
    bloom_filter = steps.stored(
        sparse_blocks.selectExpr(
            "sheet", "transform(sequence(0, 63), n -> nvl(words[n], 0L)) AS words"
        )
    )

    hashed_rows = rows.select(struct("*").alias("row"), bit_index).selectExpr(
        "*", block_sql, word_sql
    )
    with_filter = hashed_rows.join(broadcast(bloom_filter), "sheet", "left")
    might_match = expr("getbit(words[word], place % 64) <=> 1")
    joined = with_filter.filter(might_match).select("row.*").join(lookup, keys, "left")
    return joined.unionByName(
        with_filter.filter(~might_match).select("row.*"), allowMissingColumns=True
    )


def size_aware_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Left join a lookup with one row per key, whose ``bytes`` column gives the total size of that key's rows.

    Rows of a skewed key are spread over a number of buckets proportional to their total size, using ``salt``, a hash
    that varies between those rows. Lookup rows are replicated only for skewed keys. Neither input may have a column
    named ``salt`` or ``salts``.
    """
    lookup, metrics = steps.materialize_with_metrics(
        lookup, total=F.sum("bytes"), largest=F.max("bytes")
    )
    bucket_bytes = max(BYTES_PER_SALT, (metrics["total"] or 0) // MAX_HEAVY_KEYS)
    if (metrics["largest"] or 0) <= bucket_bytes:
        return rows.join(lookup.drop("bytes"), key, "left")
    with_salt_counts = lookup.withColumn(
        "salts", greatest(ceil(col("bytes") / bucket_bytes), lit(1))
    ).drop("bytes")
    skewed_keys = broadcast(with_salt_counts.filter("salts > 1").select(key, "salts"))
    salted_rows = rows.join(skewed_keys, key, "left").withColumn(
        "salt", pmod(salt, coalesce("salts", lit(1)))
    )
    replicated_lookup = with_salt_counts.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(replicated_lookup.drop("salts"), [key, "salt"], "left")
        .drop("salt")
    )
