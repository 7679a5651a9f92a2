"""Command line: ``spark-submit -m quayside <command> ...`` or ``python -m quayside``.

Commands:

* ``refresh SOURCES WAREHOUSE --run 2025-01-01T02:00 [--gold 2025-01-01T03:00]
  [--config load_config.csv] [--reviews reviews.csv]``: one nightly refresh (ingest,
  silver, load log, gold) into a warehouse root.
* ``job NAME SOURCES [--output PATH]``: run one named job over a landing folder
  and show its result, or write it as Parquet to ``PATH``.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone


def _instant(text: str) -> datetime:
    """The instant that ``text`` names; without an offset it is UTC."""
    instant = datetime.fromisoformat(text)
    return instant.astimezone(timezone.utc) if instant.tzinfo else instant.replace(
        tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quayside")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="run one nightly refresh")
    run.add_argument("sources", help="folder of landed store tables")
    run.add_argument("warehouse", help="root folder of the warehouse tables")
    run.add_argument("--run", required=True, help="run time, UTC, e.g. 2025-01-01T02:00")
    run.add_argument("--gold", help="gold refresh time (default: the run time)")
    run.add_argument("--config", help="load config CSV (default: every table of the model)")
    run.add_argument("--reviews", help="review CSV (default: SOURCES/review_landing.parquet)")
    one = commands.add_parser("job", help="run one named job")
    one.add_argument("name", help="job name, e.g. monthly_revenue")
    one.add_argument("sources", help="folder of landed store tables")
    one.add_argument("--output", help="write the result as Parquet here")
    args = parser.parse_args(argv)

    from quayside.session import build_session
    spark = build_session("quayside")
    if args.command == "refresh":
        from quayside.plans import refresh, silver
        from quayside.sources.ingest import read_load_config, read_reviews_csv
        from quayside.sources.store import SourceSystem, read_landed
        from quayside.warehouse import Warehouse
        warehouse = Warehouse(spark, args.warehouse, name="quayside")
        reviews = (read_reviews_csv(spark, args.reviews) if args.reviews else
                   silver.reviews_from_landing_table(
                       read_landed(spark, args.sources, "review_landing")))
        run_ts = _instant(args.run)
        result = refresh.refresh_day(warehouse, SourceSystem(spark, args.sources), reviews,
                                     run_ts, _instant(args.gold) if args.gold else run_ts,
                                     read_load_config(spark, args.config))
        result.show(truncate=False)
        return
    from quayside.plans import jobs
    from quayside.streaming import jobs as stream_jobs
    job = getattr(jobs, f"{args.name}_job", None) or getattr(stream_jobs, f"{args.name}_job")
    result = job(spark, args.sources)
    if args.output:
        result.write.mode("error").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
