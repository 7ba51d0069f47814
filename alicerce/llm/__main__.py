"""Run one corpus query on a folder of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from alicerce.llm import queries
from alicerce.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m alicerce.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "--data", required=True, help="folder of tables, each as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"alicerce {args.query}")
    getattr(queries, args.query)(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
