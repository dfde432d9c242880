"""``python -m searchlens.llm``: apply a corpus operator to a directory and write the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from searchlens.llm import queries
from searchlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m searchlens.llm")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="operator")
    for name in queries.__all__:
        help_text = inspect.getdoc(getattr(queries, name)).replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    getattr(queries, args.name)(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
