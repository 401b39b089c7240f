"""Run one corpus query on a folder of Parquet tables and write its result."""

from __future__ import annotations

import argparse
import inspect

from marketloop.llm import queries
from marketloop.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and name[0] != "_"
    and "data_dir" in inspect.signature(query).parameters
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser("python -m marketloop.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    QUERIES[arguments.query](build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
