"""Run one of the shop's jobs on a folder of delivered tables."""

import argparse
from collections.abc import Sequence

from vaultloom.queries.catalogue import get_all_jobs
from vaultloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m vaultloom.queries",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("folder", help="folder with the delivered Parquet tables")
    parser.add_argument(
        "--output",
        help="new folder to write the result to (default: show its first rows)",
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](build_session(), args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
