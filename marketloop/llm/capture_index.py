"""Merge the sorted capture runs of many archives into one index, ordered by URL key and timestamp.

The runs are range-partitioned into partitions of bounded size, and each task does a k-way merge of its slice of
every run with a loser tree. The partitioning key also includes the timestamp, page id, archive and rank, so a skewed
URL with very many captures is spread over several tasks, even if those captures are otherwise identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from marketloop.llm.arrays import find_run_boundaries
from marketloop.llm.steps import (
    materialize_with_metrics,
    compute_range_offset,
    stored,
    estimate_task_count,
)
from marketloop.llm.url_filter import split_url
from marketloop.operators.joins import lookup_join

Item = TypeVar("Item")


def url_key(url: Column | str) -> Column:
    """A form that sorts by site, such as ``org,example)/a?x=1&y=2`` for ``http://www.example.org/A?y=2&x=1``."""
    host, path, query = split_url(url)
    domain = regexp_replace(host, r"^(.*@)?(www\d*\.)?|:\d*$", "")
    port = regexp_extract(host, r":(?!(80|443)$)\d+$", 0)
    params = when(
        query != "",
        concat(lit("?"), array_join(sort_array(split(lower(query), "&")), "&")),
    )
    reversed_domain = array_join(reverse(split(domain, r"\.")), ",")
    return concat_ws(
        "",
        reversed_domain,
        port,
        lit(")"),
        when(path != "", lower(path)).otherwise("/"),
        params,
    )


def sort_keys(captures: pa.Table) -> list[tuple]:
    """Return each capture's sort key, ending with its row index. Null page ids sort first, as they do in Spark."""
    times = captures["captured_at"].cast(pa.int64())
    page_ids = captures["page_id"].fill_null(-(1 << 63))
    return list(
        zip(
            captures["url_key"].to_pylist(),
            times.to_pylist(),
            page_ids.to_pylist(),
            range(len(captures)),
        )
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs with one comparison per tree level for each item (Knuth, volume 3, section 5.4.1).

    Each internal node stores the run that lost the comparison at that node. After the winning run advances to its
    next item, only the comparisons on its path to the root are repeated.
    """
    iterators = list(map(iter, runs))
    num_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_runs(runs: DataFrame, *, captures_per_task: int = 250_000) -> DataFrame:
    """Merge all captures and add a zero-based ``position``, ordered by ``url_key``, ``captured_at`` and ``page_id``.

    In ``runs``, ``rank`` must number the rows of each ``archive`` in that order. Ties are broken by ``archive`` and
    ``rank``. Other columns pass through.
    """
    runs, metrics = materialize_with_metrics(runs)
    num_tasks = estimate_task_count(runs, metrics["rows"], captures_per_task)
    partitioned = runs.repartitionByRange(
        num_tasks, "url_key", "captured_at", "page_id", "archive", "rank"
    )
    run_slices = partitioned.sortWithinPartitions("archive", "rank").withColumn(
        "part", spark_partition_id()
    )
    merged = stored(run_slices.mapInArrow(_merged, run_slices.schema))
    return merged.withColumn(
        "position", compute_range_offset(merged, "part", lit(1)) + col("rank")
    ).drop("part", "rank")


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add ``capture_no``, the one-based sequence number within a URL key, and ``n_captures``, that key's row count."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("capture_no"), count("*").alias("n_captures")
    )
    return lookup_join(index, url_stats, "url_key").withColumn(
        "capture_no", expr("position - capture_no + 1")
    )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range partition and renumber ``rank`` in the merged order."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    keys = sort_keys(table)
    bounds = find_run_boundaries(table["archive"].to_numpy())
    order = [
        key[-1]
        for key in loser_tree_merge(
            [keys[start:stop] for start, stop in pairwise(bounds)]
        )
    ]
    rank_index = table.schema.get_field_index("rank")
    yield from table.take(order).set_column(
        rank_index, "rank", pa.array(np.arange(len(order)))
    ).to_batches()
