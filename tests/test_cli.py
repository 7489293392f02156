"""The command-line runner, in-process."""

from __future__ import annotations

import tempfile

from marquee.__main__ import main
from marquee.sources.destination import Destination


def test_run_then_ingest(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    assert main(["run", "--source", sf001, "--dest", f"{folder}/cat", "--database", "cli_cat"]) == 0
    dest = Destination(spark, "cli_cat", f"{folder}/cat")
    films_before = dest.table("films").count()
    assert main(["ingest", "--dest", f"{folder}/cat", "--database", "cli_cat", "--route", "films",
                 "--log", f"{sf001}/film_requests.parquet", "--load-id", "first"]) == 0
    assert dest.table("films").count() > films_before
    assert dest.exists("quality_report")
