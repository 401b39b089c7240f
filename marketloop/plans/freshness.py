"""Change detection for rebuilding only the derived tables whose inputs have changed.

A *fingerprint* is a hash of an input's metadata: file names, sizes and modification times, or the part directories of a
stored table. Neither requires reading any data. After a build, a table records its input fingerprints along with its
own, so a table that is missing, partially built or modified by another job is never treated as up to date.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from marketloop.sources.csv_files import find_csv_files
from marketloop.sources.store import Store, Table

INPUT_FINGERPRINT_KEY = "built_from"
OUTPUT_FINGERPRINT_KEY = "built_as"

Fingerprints = Mapping[str, str]


def fingerprint_files(
    spark: SparkSession, folder: str, *datasets: str
) -> dict[str, str]:
    """Return the fingerprint of each named CSV dataset in a folder, including datasets with no files."""
    files_by_dataset = {name: find_csv_files(spark, folder, name) for name in datasets}
    return {
        name: _digest(
            [(file.name, file.size, file.modified) for file in files_by_dataset[name]]
        )
        for name in datasets
    }


def fingerprint_tables(store: Store, *table_names: str) -> dict[str, str]:
    """Return the fingerprint of each named table. The table's ``notes`` metadata is excluded."""
    return {name: _digest(store[name].version().parts) for name in table_names}


def is_up_to_date(table: Table, input_fingerprints: Fingerprints) -> bool:
    """Return whether the table was built from exactly these inputs and has not been modified since."""
    version = table.version()
    return version.notes.get(
        INPUT_FINGERPRINT_KEY
    ) == input_fingerprints and version.notes[OUTPUT_FINGERPRINT_KEY] == _digest(
        version.parts
    )


def refresh(
    store: Store,
    inputs_by_table: Mapping[str, Fingerprints],
    build: Callable[[list[str]], object],
) -> None:
    """Call ``build`` with the names of the stale tables, if there are any, and record their new fingerprints.

    Input fingerprints are computed before the build, so an input that changes during it makes its tables stale again.
    """
    if stale_tables := [
        name
        for name, fingerprints in inputs_by_table.items()
        if not is_up_to_date(store[name], fingerprints)
    ]:
        build(stale_tables)
        for name, output_fingerprint in fingerprint_tables(
            store, *inputs_by_table
        ).items():
            if not is_up_to_date(store[name], inputs_by_table[name]):
                store[name].annotate(
                    {
                        INPUT_FINGERPRINT_KEY: inputs_by_table[name],
                        OUTPUT_FINGERPRINT_KEY: output_fingerprint,
                    }
                )


def _digest(value: object) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()
