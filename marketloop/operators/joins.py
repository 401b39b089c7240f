"""Join helpers for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join facts, which may be skewed on ``key``, to a lookup table that was aggregated by that key.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides read directly from
    a shuffle. By default Spark would run the join in the lookup's aggregation stage, leaving the hot key in
    one task. Rewriting the join key as an equivalent expression forces a separate shuffle of the lookup. Spark
    then also knows the lookup's actual size, and broadcasts it only if it is small.

    Use a plain join when the lookup is read from a table, or when the facts have one row per key.
    """
    join_keys = [key] if isinstance(key, str) else key
    return facts.join(
        lookup.withColumns({name: greatest(name, name) for name in join_keys}),
        join_keys,
        how,
    )
