"""Command-line interface: ``martsync JOB CONFIG`` runs a job and ``martsync query NAME DIR`` runs a query."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path

from martsync.config import Config, ConfigError
from martsync.functions.costs import Tolerance
from martsync.operators.compare import COST_RULE, ChangeRule
from martsync.plans import catch_up, fetch, incremental, refresh, repair, revert
from martsync.plans.run import SyncReport
from martsync.plans.summary import update_summary
from martsync.queries.catalogue import QUERIES
from martsync.schema import FEED, KEY_FILE, KEY_LIST, MEASURE, SALES
from martsync.session import build_session
from martsync.sources.files import read_dataset, write_dataset
from martsync.sources.snapshot import Source

EXIT_REFUSED = 3

_OPTIONS = {
    "--watch": {
        "nargs": "+",
        "choices": SALES.columns_of(MEASURE),
        "help": "compare these measures one by one instead of the sum of the two costs",
    },
    "--tolerance": {
        "type": float,
        "default": Tolerance().absolute,
        "help": "the absolute tolerance",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the run's logical time (default: the load time)",
    },
    "--force-full": {
        "action": "store_true",
        "help": "rebuild whatever the stored state says",
    },
    "--first-refresh": {
        "action": "store_true",
        "help": "rebuild if the control table has no row for the table",
    },
    "--feed": {"required": True, "help": "a .parquet or .csv dataset of polls"},
    "--set-aside-late": {
        "action": "store_true",
        "help": "go on without versions that came too late for their poll",
    },
    "--poll": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the time of the poll",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "let an empty source empty the target",
    },
    "--keys": {"required": True, "help": "a .parquet or .csv dataset of keys"},
    "--months": {
        "nargs": "+",
        "type": int,
        "metavar": "YYYYMM",
        "help": "default: all",
    },
}
_JOBS = {
    "upsert": (
        "replace lines whose cost changed and insert new ones",
        "--watch",
        "--tolerance",
    ),
    "upsert-latest": (
        "upsert only the latest row of each key",
        "--watch",
        "--tolerance",
    ),
    "upsert-fetch": (
        "upsert, fetching only the needed rows from the source database",
        "--watch",
        "--tolerance",
    ),
    "append": ("insert lines with unseen keys",),
    "mirror": ("make the target equal the source, key by key", "--allow-empty"),
    "refresh": ("rebuild the target", "--run-time", "--allow-empty"),
    "scheduled": (
        "rebuild the target if that is due, else append",
        "--run-time",
        "--force-full",
        "--first-refresh",
    ),
    "per-account": (
        "rebuild the accounts that are due and append to the rest",
        "--run-time",
        "--allow-empty",
    ),
    "resume": ("load the missing lines of a key file", "--keys"),
    "catch-up": (
        "apply missed polls as successive upserts, keeping a journal",
        "--feed",
        "--set-aside-late",
    ),
    "revert": ("take back one poll of a catch-up", "--poll"),
    "load-keys": ("load the listed keys that are missing", "--keys"),
    "repair-keys": ("reload the listed keys", "--keys"),
    "delete-keys": ("delete the listed keys", "--keys"),
    "repair-months": ("reload the months that differ from the source", "--allow-empty"),
    "refresh-accounts": ("carry current account details into the stored rows",),
    "remove-copies": ("remove the copies that retried inserts left",),
    "compact": ("rewrite months as few, sorted files", "--months"),
    "widen-ids": ("rewrite the target for unsigned_ids",),
}
_SWITCHES = ("allow_empty", "force_full", "first_refresh", "set_aside_late")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martsync", description="Keep a reporting table in step with its source."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (help_text, *options) in _JOBS.items():
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument(
            "config", type=Path, help="a TOML file that names the source and the target"
        )
        job_parser.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            help="the rows' created_at (default: now, in UTC)",
        )
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail if any source row has to be rejected",
        )
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that the target and streams no longer use"
    )
    superseded_parser.add_argument("config", type=Path)

    query_parser = subparsers.add_parser(
        "query",
        help="run a report, or try a job on a copy, over a folder of tables",
        epilog="\n".join(
            f"{name:28}{query_fn.__doc__.splitlines()[0]}"
            for name, query_fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new .parquet or .csv path for the result (default: show its first rows)",
    )
    return parser


def run_job(args: argparse.Namespace, config: Config) -> SyncReport:
    target = config.target()
    load_time = args.load_time or datetime.now(UTC)
    kwargs = {"options": config.run_options(args.strict)}
    kwargs |= {name: getattr(args, name) for name in _SWITCHES if name in args}
    if "run_time" in args:
        kwargs["run_time"] = args.run_time or load_time
    if "watch" in args:
        base_rule = ChangeRule.each_of(args.watch) if args.watch else COST_RULE
        kwargs["rule"] = ChangeRule(base_rule.watched, Tolerance(args.tolerance))

    match args.command:
        case "upsert":
            return incremental.run_upsert(config.source(), target, load_time, **kwargs)
        case "upsert-latest":
            return incremental.run_upsert_latest(
                config.source(), target, load_time, **kwargs
            )
        case "upsert-fetch":
            return fetch.run_upsert_from_database(
                *config.source_tables(), target, load_time, **kwargs
            )
        case "append":
            return incremental.run_append(config.source(), target, load_time, **kwargs)
        case "mirror":
            return incremental.run_mirror(config.source(), target, load_time, **kwargs)
        case "refresh":
            control = config.control() if config.has("control") else None
            return refresh.run_full_refresh(
                config.source(), target, load_time, control=control, **kwargs
            )
        case "scheduled":
            _, report = refresh.run_scheduled(
                config.source(), target, config.control(), load_time, **kwargs
            )
            return report
        case "per-account":
            return refresh.run_per_account(
                config.source(), target, config.control(), load_time, **kwargs
            )
        case "resume":
            key_file_df = read_dataset(config.spark, args.keys, KEY_FILE)
            return incremental.resume_load(
                config.source(), target, key_file_df, load_time, **kwargs
            )
        case "catch-up":
            feed = Source(
                read_dataset(config.spark, args.feed, FEED), config.accounts()
            )
            table = config.monthly_table()
            audit_tables = config.poll_records()
            return catch_up.run_catch_up(
                feed,
                table,
                audit_tables.reports,
                journal=audit_tables.journal,
                **kwargs,
            )
        case "revert":
            return revert.revert_run(
                config.monthly_table(),
                config.poll_records().journal,
                args.poll,
                **kwargs,
            )
        case "load-keys":
            keys_df = config.dataset(args.keys, KEY_LIST)
            return repair.load_keys(
                config.source(), target, keys_df, load_time, **kwargs
            )
        case "repair-keys":
            keys_df = config.dataset(args.keys, KEY_LIST)
            return repair.repair_keys(
                config.source(), target, keys_df, load_time, **kwargs
            )
        case "delete-keys":
            return repair.delete_keys(
                target, config.dataset(args.keys, KEY_LIST), **kwargs
            )
        case "repair-months":
            return repair.repair_months(config.source(), target, load_time, **kwargs)
        case "refresh-accounts":
            return repair.refresh_accounts(target, config.accounts(), **kwargs)
        case "remove-copies":
            return repair.remove_copies(config.source(), target, **kwargs)
        case "compact":
            return repair.compact_months(target, args.months, **kwargs)
        case "widen-ids":
            return repair.widen_ids(target, **kwargs)
    raise ValueError(f"Unknown job: {args.command}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Jobs print their report as JSON and exit with status 3 if they reject an empty source."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martsync").setLevel(logging.INFO)

    if args.command == "query":
        result_df = QUERIES[args.name](build_session(), args.data_dir)
        if args.output:
            write_dataset(result_df, args.output)
        else:
            result_df.show()
        return 0

    # The target's partition metadata and lock are stored in the catalog, so it must persist across runs.
    spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
    try:
        config = Config(spark, args.config)
        if args.command == "superseded":
            for folder in config.superseded_folders():
                print(folder)
            return 0
        report = run_job(args, config)
        if config.has("summary"):
            update_summary(config.monthly_table(), config.summary())
    except ConfigError as error:
        parser.error(str(error))
    print(json.dumps(asdict(report)))
    return EXIT_REFUSED if report.refused else 0
