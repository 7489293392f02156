"""Command-line runner for the catalogue jobs.

    python -m marquee load    --source /data/src --dest /warehouse/catalogue
    python -m marquee build   --dest /warehouse/catalogue
    python -m marquee check   --dest /warehouse/catalogue
    python -m marquee ingest  --dest /warehouse/catalogue --route films --log /landing/film_requests --load-id 2026-06-30
    python -m marquee run     --source /data/src --dest /warehouse/catalogue

On a cluster, submit ``marquee/__main__.py`` with ``spark-submit`` (ship the
package with ``--py-files``) and the same arguments.

``run`` is the scheduled job: load once, publish the models, run the checks.
"""

from __future__ import annotations

import argparse
import sys

from marquee.plans import pipeline
from marquee.plans.ingest import Ingestor
from marquee.plans.publish import publish_models
from marquee.session import build_session
from marquee.sources import replicate
from marquee.sources.destination import Destination

DEFAULT_DATABASE = "catalogue"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load", "build", "check", "ingest", "run"])
    parser.add_argument("--source", help="folder of <table>.parquet source tables")
    parser.add_argument("--dest", required=True, help="destination folder (shared storage)")
    parser.add_argument("--database", default=DEFAULT_DATABASE)
    parser.add_argument("--route", choices=["films", "actors", "film_actors"])
    parser.add_argument("--log", help="request log (Parquet file or folder)")
    parser.add_argument("--load-id", help="name of this ingest load; rerunning it is a no-op")
    args = parser.parse_args(argv)

    spark = build_session("marquee")
    dest = Destination(spark, args.database, args.dest)
    existing = ("films", "actors", "film_actors")
    if args.command in ("build", "check", "ingest"):
        for name in existing + ("film_category", "users"):
            if not dest.exists(name):
                from marquee.schema import SPECS
                dest.create(name, SPECS[name].schema)
    if args.command == "load":
        replicate.replicate_once(replicate.read_sources(spark, args.source), dest).show()
    elif args.command == "build":
        pipeline.build_models(dest).show()
    elif args.command == "check":
        views = publish_models(spark, dest.database)
        pipeline.run_check_suite(dest, views).show(30, truncate=False)
    elif args.command == "ingest":
        if not (args.route and args.log and args.load_id):
            parser.error("ingest needs --route, --log and --load-id")
        out = Ingestor(dest).run(args.route, spark.read.parquet(args.log), args.load_id)
        out.groupBy("outcome").count().show()
    elif args.command == "run":
        pipeline.scheduled_load_and_build(replicate.read_sources(spark, args.source), dest).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
