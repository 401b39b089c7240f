"""Helpers for generating fuzzed and empty datasets and running comparisons concurrently."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloop import schemas

STAR_SCHEMA = ("lineitem", "orders", "part", "customer", "nation", "region")
TABLES = (*schemas.SCHEMAS_BY_TABLE, *STAR_SCHEMA, "documents")
STATIC_TABLES = ("signal_rules", "nation", "region")

# Columns that are never null, in addition to each table's first column.
NON_NULL_COLUMNS = {
    "agent_insights": ("created_at", "agent_name", "question", "answer"),
    "analytical_results": (
        "created_at",
        "analysis_type",
        "result_summary",
        "result_data",
    ),
    "agent_calls": ("called_at", "kind", "agent_name"),
    "crm_opportunities": ("opportunityid",),
}

# Synthetic edge-case values for string columns.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\xa0",
    "None",
    "NULL",
    "0",
    "-1",
    '"',
    "\\",
    "a,b\r\nc",
    "\r",
    "#",
]
EDGE_CASE_TEXTS += ["%s{x}", "ÀÉ📦", "{}", "...", "unknown"]


def create_fuzzed_copy(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Copy a dataset, randomly replacing values with nulls, edge cases or values from other rows.

    ID columns are skewed so that about a third of the rows share one hot key.
    """
    rng = random.Random(seed)
    hot_order_id = pq.read_table(f"{source_dir}/raw_order_items.parquet")["order_id"][
        0
    ].as_py()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        for col_index, field in enumerate(
            [] if name in STATIC_TABLES else list(table.schema)[1:], 1
        ):
            values = table[field.name].to_pylist()
            fuzz_values = rng.choices(
                values, k=10
            ) + EDGE_CASE_TEXTS * pa.types.is_string(field.type)
            fuzz_values += [None] * (
                0 if field.name in NON_NULL_COLUMNS.get(name, ()) else 10
            )
            hot_key = hot_order_id if field.name == "order_id" else values[0]
            skew_rate = 1 / 3 if field.name.endswith("id") else 0
            values = [
                (
                    rng.choice(fuzz_values)
                    if rng.random() < 0.06
                    else hot_key if rng.random() < skew_rate else v
                )
                for v in values
            ]
            table = table.set_column(
                col_index, field.name, pa.array(values, field.type)
            )
        row_indices = rng.sample(range(len(table)), len(table))
        if name == "agent_calls":
            index_by_call_id = {
                call_id: index
                for index, call_id in enumerate(table["call_id"].to_pylist())
            }
            row_indices = [
                *index_by_call_id.values(),
                *rng.choices(list(index_by_call_id.values()), k=len(table) // 3),
            ]
        pq.write_table(table.take(row_indices), target_dir / f"{name}.parquet")
    return str(target_dir)


def create_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Create a copy of a dataset with the same schemas and no rows."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check(name, dataset)`` for every selected test that uses the requesting fixture.

    Query planning dominates the runtime on small tables, so running queries concurrently is much faster.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            check, case["name"], case["dataset"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
