"""Run a predefined corpus processing plan and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import plans
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan specified on the command line."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("--cores", type=int, help="run on this many local threads")
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in plans.PLANS:
        sub = subparsers.add_parser(
            plan.__name__, help=inspect.getdoc(plan).splitlines()[0]
        )
        sub.add_argument("data", help="folder with one <table>.parquet per input table")
        sub.add_argument("output", help="new folder for the result")
        sub.set_defaults(plan=plan)
    options = parser.parse_args(argv)
    options.plan(build_session(options.cores), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
