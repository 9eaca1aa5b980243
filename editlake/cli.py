"""Run the jobs of a lake. Locations, brokers and the object store come from the environment."""

import argparse
import logging
import os
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from editlake import maintenance, reports
from editlake.analytics.editors import weekly_editors
from editlake.config import Settings
from editlake.operators import gold, repair, serving
from editlake.plans.catalog import PLANS
from editlake.session import build_session
from editlake.sources.captures import CaptureFolder
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.storage import join_path
from editlake.sources.tables import KeyedTable, filter_by_dates
from editlake.sources.topic import FolderTopic, KafkaTopic, Topic
from editlake.streaming import system
from editlake.streaming.articles import ArticleTotals
from editlake.streaming.catalog import VIEWS
from editlake.streaming.editors import FirstTimeEditors
from editlake.streaming.ingest import FeedIngest, replay_in_order
from editlake.streaming.job import StreamJob
from editlake.streaming.medallion import MedallionLoad
from editlake.streaming.view import WindowedView
from editlake.streaming.widening import WideSilver

# The console shows this many rows of a result. All of it is written with --output.
_CONSOLE_ROWS = 60


@dataclass(frozen=True)
class Commands:
    """The commands, each a method that takes the options of its subcommand."""

    spark: SparkSession
    settings: Settings

    def ingest(self, once: bool) -> None:
        """Publish the captured feed to the topic."""
        self._run(FeedIngest(self._lake, self._topic), self._captures.stream(), once)

    def replay(self, target: str, days: list[date]) -> None:
        """Publish the captured feed to a new topic folder, with each title's events in the order of reading."""
        captures = filter_by_dates(self._captures.read(), days, "received_at")
        replay_in_order(captures, FolderTopic(self.spark, target, self.settings.topic))

    def load(self, once: bool, strict: bool, keep_progress: bool) -> None:
        """Fill Bronze, Silver and the four Gold tables from the topic."""
        self._run(
            MedallionLoad(self._lake, strict=strict, keep_progress=keep_progress),
            self._topic.stream(),
            once,
        )

    def dashboard(self, once: bool, output: str | None) -> None:
        """Show the dashboard's figures and previews, afresh from the Gold tables at every refresh."""
        self._refresh_dashboard(output)
        while not once:
            time.sleep(self.settings.refresh_seconds)
            self._refresh_dashboard(output)

    def run_all(self, once: bool, output: str | None) -> None:
        """Run ingest, load and dashboard in one application."""
        if once:
            system.catch_up(self._lake, self._topic, self._captures.stream())
            self._refresh_dashboard(output)
            return
        with system.running(
            self._lake,
            self._topic,
            self._captures.stream(),
            self.settings.trigger_seconds,
        ):
            while not self.spark.streams.awaitAnyTermination(
                self.settings.refresh_seconds
            ):
                self._refresh_dashboard(output)

    def live(self, name: str, once: bool, lateness: str | None, seed: bool) -> None:
        """Keep a live view current from the topic."""
        lake, kind = self._lake, VIEWS[name]
        if lateness and not issubclass(kind, WindowedView):
            raise SystemExit(f"{name} takes no --lateness")
        view = kind(lake, lateness) if lateness else kind(lake)
        if seed and kind is ArticleTotals:
            view.seed(lake.gold(gold.ARTICLES).unmerged())
        elif seed and kind is FirstTimeEditors:
            view.seed(lake.silver.read())
        elif seed and kind is WideSilver:
            view.seed(lake.silver.read(), lake.bronze.read())
        elif seed:
            raise SystemExit(f"{name} takes no --seed")
        self._run(view, self._topic.stream(), once)

    def show(self, name: str, output: str | None) -> None:
        """Show a live view as of its last finished batch."""
        _show_or_write(VIEWS[name](self._lake).result(), output)

    def compact(self) -> None:
        """Fold the per-batch rows of the Gold tables and live views. Safe while their jobs run."""
        lake = self._lake
        tables = [
            *map(lake.gold, gold.GOLD_TABLE_SPECS),
            *(view(lake).table for view in VIEWS.values()),
        ]
        maintenance.compact(
            [table for table in tables if isinstance(table, KeyedTable)]
        )

    def audit(self, output: str | None) -> None:
        """Show the batches on which the Gold tables disagree, the hours that Silver lacks, and the outages."""
        lake = self._lake
        batches = repair.audit_batches(
            {
                aggregate: lake.gold(aggregate).read()
                for aggregate in gold.GOLD_TABLE_SPECS
            }
        )
        hours = repair.reconcile_layers(lake.bronze.read(), lake.silver.read())
        findings = {
            "inconsistent_batches": batches.filter("NOT consistent"),
            "incomplete_hours": hours.filter("missing_from_silver > 0"),
            "outages": serving.find_outages(lake.gold(gold.MINUTES).unmerged()),
        }
        for name, rows in findings.items():
            _show_or_write(rows, output and join_path(output, name))

    def repair_gold(self, target: str) -> None:
        """Write the Gold tables to a new folder without replayed rows, and show the overcount."""
        stored = {
            aggregate: self._lake.gold(aggregate).least_folded()
            for aggregate in gold.GOLD_TABLE_SPECS
        }
        _show_or_write(maintenance.repair_gold(stored, target))

    def rebuild_gold(self, target: str) -> None:
        """Compute the Gold tables anew from Silver, in a new folder."""
        maintenance.rebuild_gold(self._lake.silver.read(), target)

    def purge_bots(self, target: str) -> None:
        """Write Silver and Gold to a new folder without the edits of accounts that are mostly flagged as bots."""
        maintenance.purge_bots(
            self._lake.bronze.read(), self._lake.silver.read(), target
        )

    def repair_bronze(self, target: str, days: list[date]) -> None:
        """Write Bronze to another folder, by day and with each record once."""
        maintenance.repair_bronze(
            filter_by_dates(self._lake.bronze.read(), days), target
        )

    def backfill_silver(self, target: str, days: list[date]) -> None:
        """Write Silver to another folder, by day and with the edits that only Bronze has."""
        lake = self._lake
        maintenance.backfill_silver(
            filter_by_dates(lake.bronze.read(), days),
            filter_by_dates(lake.silver.read(), days),
            target,
        )

    def daily_metrics(self, target: str, days: list[date]) -> None:
        """Rebuild the daily figures of each wiki from Silver."""
        maintenance.rebuild_daily_metrics(self._lake.silver.read(), target, days)

    def weekly_editors(self, target: str, days: list[date], output: str | None) -> None:
        """Rebuild the daily summaries of each wiki's editors, and estimate daily and seven-day editors."""
        _show_or_write(
            weekly_editors(
                maintenance.store_editor_sketches(
                    self._lake.silver.read(), target, days
                )
            ),
            output,
        )

    def report(self, name: str, days: list[date], output: str | None) -> None:
        """Run a report on the captured feed, Bronze or Silver."""
        if name in reports.FEED_REPORTS:
            rows = filter_by_dates(self._captures.read(), days, "received_at")
        else:
            rows = filter_by_dates(
                (
                    self._lake.bronze
                    if name in reports.BRONZE_REPORTS
                    else self._lake.silver
                ).read(),
                days,
            )
        _show_or_write(reports.REPORTS[name](rows), output)

    def query(self, name: str, data_dir: str, output: str | None) -> None:
        """Run a job or report on a data folder."""
        _show_or_write(PLANS[name](self.spark, data_dir), output)

    @property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.settings.paths)

    @property
    def _topic(self) -> Topic:
        settings = self.settings
        if settings.brokers:
            return KafkaTopic(
                self.spark, settings.brokers, settings.topic, settings.starting_offsets
            )
        return FolderTopic(self.spark, settings.paths.topic, settings.topic)

    @property
    def _captures(self) -> CaptureFolder:
        return CaptureFolder(
            self.spark,
            self.settings.paths.feed,
            as_text=self.settings.feed_format == "text",
        )

    def _run(self, job: StreamJob, source: DataFrame, once: bool) -> None:
        if once:
            job.catch_up(source)
        else:
            job.start(source, self.settings.trigger_seconds).awaitTermination()

    def _refresh_dashboard(self, output: str | None) -> None:
        refresh = serving.build_dashboard_snapshot(self._lake.gold_partials())
        if not refresh.has_data:
            print("No data yet: all four Gold tables are empty.")
        elif output:
            moment = f"refreshed_at={int(time.time())}"
            for name, rows in {"figures": refresh.figures, **refresh.previews}.items():
                _show_or_write(rows, join_path(output, name, moment))
        else:
            _print_dashboard(refresh)


def main(
    arguments: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Run the command that ``arguments`` name."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    try:
        # A query has its own data folder and needs no lake.
        settings = Settings.from_environment(
            {"LAKE_PATH": options.get("data_dir"), **environment}
        )
    except ValueError as problem:
        parser.error(str(problem))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("editlake").setLevel(logging.INFO)
    command(
        Commands(build_session(settings, f"editlake {command.__name__}"), settings),
        **options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="editlake", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        method, *shared: argparse.ArgumentParser, one_of: Mapping | None = None
    ) -> argparse.ArgumentParser:
        subcommand = subcommands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
            parents=shared,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subcommand.set_defaults(command=method)
        if one_of:
            subcommand.add_argument(
                "name", choices=one_of, metavar="name", help="one of the names below"
            )
            subcommand.epilog = "\n".join(
                f"{name:28}{item.__doc__.splitlines()[0]}"
                for name, item in one_of.items()
            )
        return subcommand

    once, output, target, days = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    once.add_argument(
        "--once", action="store_true", help="process what is there now and stop"
    )
    output.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    target.add_argument("target", help="the folder to write to")
    days.add_argument(
        "--days",
        nargs="+",
        default=[],
        type=date.fromisoformat,
        help="UTC dates; all by default",
    )

    add(Commands.ingest, once)
    add(Commands.replay, target, days)
    load = add(Commands.load, once)
    load.add_argument(
        "--strict",
        action="store_true",
        help="quarantine records that do not fit the event schema",
    )
    load.add_argument(
        "--keep-progress",
        action="store_true",
        help="store each batch's figures in a table",
    )
    add(Commands.dashboard, once, output)
    add(Commands.run_all, once, output)
    live = add(Commands.live, once, one_of=VIEWS)
    live.add_argument(
        "--seed",
        action="store_true",
        help="start from the lake, if the topic is read from its end",
    )
    live.add_argument(
        "--lateness",
        help='bound the state by ignoring records later than this, such as "2 days"',
    )
    add(Commands.show, output, one_of=VIEWS)
    add(Commands.compact)
    add(Commands.audit, output)
    add(Commands.repair_gold, target)
    add(Commands.rebuild_gold, target)
    add(Commands.purge_bots, target)
    add(Commands.repair_bronze, target, days)
    add(Commands.backfill_silver, target, days)
    add(Commands.daily_metrics, target, days)
    add(Commands.weekly_editors, target, days, output)
    add(Commands.report, days, output, one_of=reports.REPORTS)
    query = add(Commands.query, output, one_of=PLANS)
    query.add_argument("data_dir", help="the folder with the <table>.parquet inputs")
    return parser


def _print_dashboard(refresh: serving.Refresh) -> None:
    with cached(refresh.figures) as figures:
        in_series = figures.section == "minute_series"
        _show_or_write(figures.filter(~in_series).orderBy("section", "position"))
        _show_or_write(figures.filter(in_series).orderBy("position", ascending=False))
    for name, rows in refresh.previews.items():
        print(name)
        _show_or_write(rows)


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
        return
    with cached(rows):
        count = rows.count()
        rows.show(_CONSOLE_ROWS, truncate=60)
    if count > _CONSOLE_ROWS:
        print(f"{count} rows in all; --output writes them.")
