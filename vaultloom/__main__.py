"""Load the shop's CSV files into the warehouse and publish the star schema."""

import argparse
import logging
from collections.abc import Sequence

from vaultloom.plans.publish import publish_tables, publish_views
from vaultloom.plans.run import STEPS, run
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import build_session
from vaultloom.shop import DATABASE, SHOP

PUBLISHERS = {"views": publish_views, "tables": publish_tables}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaultloom", description=__doc__)
    parser.add_argument("source_folder", help="folder with the delivered CSV files")
    parser.add_argument(
        "--warehouse",
        help="folder of the stored tables (default: _warehouse in the source folder)",
    )
    parser.add_argument(
        "--step",
        dest="steps",
        nargs="+",
        choices=STEPS,
        default=STEPS,
        help="default: all",
    )
    parser.add_argument(
        "--database", default=DATABASE, help="catalog database to publish in"
    )
    parser.add_argument(
        "--publish", choices=PUBLISHERS, default="views", help="publish views or copies"
    )
    args = parser.parse_args(argv)
    warehouse = Warehouse(
        build_session(), args.warehouse or f"{args.source_folder}/_warehouse", SHOP
    )
    run(
        warehouse,
        args.source_folder,
        args.database,
        args.steps,
        PUBLISHERS[args.publish],
    )


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vaultloom").setLevel(logging.INFO)
    main()
