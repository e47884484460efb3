"""Run a dataflow document from the command line.

    python -m tallyloom.run_document census.json --param year=2024 \\
        --base s3a://bucket/data --tables s3a://bucket/warehouse

or submit ``tallyloom/run_document.py`` with ``spark-submit`` (shipping the
package with ``--py-files``); the session takes the submitter's configuration.
The document is checked as a whole first; outputs are then written in order and
a one-line report per output is printed.  The exit status is 1 if an output failed (the
remaining outputs are skipped, earlier ones stay written), 2 if the document is
invalid.  ``--check`` only validates.
"""

from __future__ import annotations

import argparse
import sys

from tallyloom.plans.document import check_document


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyloom.run_document", description=__doc__.splitlines()[0])
    parser.add_argument("document", help="path of the JSON dataflow document")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="run parameter filled into {{ KEY }} placeholders (repeatable)")
    parser.add_argument("--base", default=None, help="folder that paths starting with / are taken relative to")
    parser.add_argument("--tables", default=None, help="root folder of keyed tables (default: <base>/tables)")
    parser.add_argument("--skip-outputs", type=int, default=0, help="resume after this many outputs")
    parser.add_argument("--check", action="store_true", help="only check the document")
    args = parser.parse_args(argv)

    with open(args.document, encoding="utf-8") as fh:
        text = fh.read()
    params = dict(p.split("=", 1) for p in args.param)
    fault = check_document(text, params.keys() or ("year",))
    if fault:
        print(f"invalid document: {fault}", file=sys.stderr)
        return 2
    if args.check:
        print("document is valid")
        return 0

    if not (args.base or args.tables):
        print("--base or --tables must name a folder every executor can reach", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from tallyloom.plans.dataflow import DataflowRunner
    from tallyloom.sinks.tables import TableStore

    spark = SparkSession.builder.appName("tallyloom-run-document").getOrCreate()
    tables = args.tables or f"{args.base.rstrip('/')}/tables"
    runner = DataflowRunner(spark, args.base, TableStore(spark, tables))
    report = runner.run(text, params, skip_outputs=args.skip_outputs, on_error="stop")
    for o in report.outputs:
        line = f"{o.dataflow}\t{o.index}\t{o.name}\t{o.kind}\t{o.target}\t{o.status}\t{o.rows_written}"
        print(line + (f"\t{o.error}" if o.error else ""))
    return 1 if report.failed else 0


if __name__ == "__main__":
    sys.exit(main())
