"""Run a corpus query over a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rentloom.catalog import get_module_queries
from rentloom.llm import queries
from rentloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the query, creating a Spark session if none is provided."""
    named_queries = get_module_queries(queries)
    parser = ArgumentParser(prog="python -m rentloom.llm", description=__doc__)
    parser.add_argument(
        "query",
        choices=list(named_queries),
        metavar="query",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "location", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    named_queries[args.query](spark or build_session(), args.location).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
