"""Tests for collecting a size-limited training sample."""

from pyspark.sql.functions import xxhash64

from marketloop.llm.fitting import collect_balanced_sample
from tests.support import rows


def test_samples_smallest_hashes_per_label_despite_many_duplicates(spark):
    examples_df = spark.range(30_000).selectExpr(
        "if(id < 5, 'rare', 'usual') AS label", "if(id < 3000, id, 7) AS value"
    )
    sorted_by_hash = [
        row[1:]
        for row in rows(examples_df.distinct().select(xxhash64("label", "value"), "*"))
    ]
    expected = [row for row in sorted_by_hash if row[0] == "rare"] + [
        row for row in sorted_by_hash if row[0] == "usual"
    ][:20]
    sample = collect_balanced_sample(examples_df, "label", per_label=30, limit=25)
    assert sorted(tuple(row.values()) for row in sample.to_pylist()) == sorted(expected)
