"""Run one corpus query from the command line: ``python -m riskloom.llm <query> --data-dir ... --output ...``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.llm import queries
from riskloom.sources.sinks import write_table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write the result to a Parquet table named after it, and print the output path and row count."""
    parser = argparse.ArgumentParser(
        prog="riskloom.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        if "cache_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--cache-dir", help="where counts are kept between runs"
            )
    options = vars(parser.parse_args(argv))
    name = options.pop("name")
    output_dir = options.pop("output")
    spark = SparkSession.builder.appName(f"riskloom {name}").getOrCreate()
    result_df = write_table(QUERIES[name](spark, **options), output_dir, name)
    print(
        json.dumps({"output": f"{output_dir}/{name}", "row_count": result_df.count()})
    )


if __name__ == "__main__":
    main()
