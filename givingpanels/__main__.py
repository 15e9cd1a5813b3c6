"""Command line: ``python -m givingpanels build --input DIR --output DIR``.

Runs every batch job from the raw tables in DIR to written panels, tables
and estimates, and prints the row, donor, county and state reports as JSON.
"""

from __future__ import annotations

import argparse
import json

from givingpanels.plans import build
from givingpanels.session import local_session, submitted_session


def main() -> None:
    ap = argparse.ArgumentParser(prog="givingpanels")
    ap.add_argument("command", choices=["build", "donors", "exposure", "survey", "gifts"])
    ap.add_argument("--input", required=True, help="folder with one Parquet table per name")
    ap.add_argument("--output", required=True, help="folder for written outputs")
    ap.add_argument("--cores", type=int, help="run on so many cores of this machine instead of the configured cluster")
    args = ap.parse_args()
    spark = local_session(args.cores) if args.cores else submitted_session()
    run = {"build": build.build_all, "donors": build.build_donor_panels,
           "exposure": build.build_exposure_panel, "survey": build.build_survey_panel,
           "gifts": build.build_gift_tables}[args.command]
    print(json.dumps(run(spark, args.input, args.output), default=str))


if __name__ == "__main__":
    main()
