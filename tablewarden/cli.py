"""Command-line interface. See `python -m tablewarden --help`."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tablewarden import queries
from tablewarden.errors import GovernanceError
from tablewarden.jobs import (
    bulk_access,
    configure,
    hooks,
    ingest,
    privileges,
    publish,
    repair,
)
from tablewarden.jobs.store import GovernanceStore
from tablewarden.session import build_session
from tablewarden.sources.request_files import RequestFiles, load_requests
from tablewarden.sources.schemas import REQUEST_HEADER_SCHEMA, create_literal_df
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import checkpoint
from tablewarden.storage.scripts import Scripts, phase_order
from tablewarden.streaming.builds import PostHooks

Command = Callable[[SparkSession, Namespace], int | None]
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a project failed, 2 on a `GovernanceError`."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(queries.get_query_registry().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        return options.run(spark or build_session(), options) or 0
    except GovernanceError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablewarden")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries that `run` offers.")

    def add_command(
        name: str, handler: Command, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    query_parser = add_command("run", _run_query, _add_warehouse_options)
    query_parser.add_argument(
        "query", choices=sorted(queries.get_query_registry()), metavar="QUERY"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, show a few rows"
    )

    add_command(
        "configure", _configure_tables, _add_run_options, _add_feature_flag_options
    )
    add_command(
        "configure-requests",
        _configure_requests,
        _add_run_options,
        _add_request_options,
    )
    project_parser = add_command(
        "configure-project",
        _configure_project,
        _add_run_options,
        _add_feature_flag_options,
    )
    project_parser.add_argument("--project", required=True)
    project_parser.add_argument("--manifest", required=True)
    project_parser.add_argument("--access-file")
    project_parser.add_argument("--masking-file")
    project_parser.add_argument(
        "--database", help="use the access rules kept for this database"
    )

    add_command("ingest", _ingest, _add_request_options, _add_output_options)
    add_command("hooks", _run_hooks, _add_store_options, _add_output_options)
    add_command(
        "follow-builds", _process_new_builds, _add_store_options, _add_output_options
    )
    add_command(
        "reapply-grants", _reapply_grants, _add_store_options, _add_output_options
    )
    revoke_parser = add_command(
        "revoke-grants", _revoke_grants, _add_store_options, _add_output_options
    )
    revoke_parser.add_argument(
        "--identity",
        action="append",
        nargs=2,
        metavar=("TYPE", "NAME"),
        help="offboard only this user, role or group; may be repeated",
    )
    hook_parser = add_command(
        "table-hook",
        _run_table_hook,
        _add_store_options,
        _add_output_options,
        _add_table_options,
    )
    hook_parser.add_argument("--materialization", required=True)
    hook_parser.add_argument("--full-refresh", action="store_true")
    add_command(
        "repair-policies", _repair_policies, _add_store_options, _add_output_options
    )
    reconcile_parser = add_command(
        "reconcile", _reconcile, _add_store_options, _add_output_options
    )
    reconcile_parser.add_argument(
        "--dry-run", action="store_true", help="write only the plan and reports"
    )
    add_command(
        "derive-rules", _derive_rules, _add_warehouse_options, _add_output_options
    )

    publish_parser = add_command(
        "publish",
        _publish,
        _add_warehouse_options,
        _add_output_options,
        _add_table_options,
    )
    publish_parser.add_argument(
        "--source", required=True, help="the table's raw rows, as Parquet"
    )
    publish_parser.add_argument(
        "--on-unsupported", choices=("raise", "null", "skip"), default="raise"
    )
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder with the warehouse's tables"
    )


def _add_store_options(parser: ArgumentParser) -> None:
    _add_warehouse_options(parser)
    parser.add_argument(
        "--store", required=True, help="folder that keeps state between runs"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for what the job writes"
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--project", required=True)
    parser.add_argument(
        "--table", required=True, nargs=3, metavar=("DATABASE", "SCHEMA", "NAME")
    )


def _add_run_options(parser: ArgumentParser) -> None:
    _add_store_options(parser)
    parser.add_argument(
        "--dry-run", action="store_true", help="show the plan and change nothing"
    )
    parser.add_argument(
        "--output", help="folder to which a dry run writes its whole scripts"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="identifies the run; repeat it to restart one (default: now)",
    )


def _add_feature_flag_options(parser: ArgumentParser) -> None:
    parser.add_argument("--no-access", dest="with_access", action="store_false")
    parser.add_argument("--no-masking", dest="with_masking", action="store_false")


def _add_request_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="Parquet table listing the requests"
    )
    parser.add_argument(
        "--manifests", required=True, help="folder of <request_id>.json"
    )
    parser.add_argument("--access-files", help="folder of <request_id>.yml")
    parser.add_argument("--masking-files", help="folder of <request_id>.yml")


def _open_store(spark: SparkSession, options: Namespace) -> GovernanceStore:
    return GovernanceStore(Warehouse(spark, options.warehouse), options.store)


def _load_requests(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, RequestFiles]:
    headers = spark.read.schema(REQUEST_HEADER_SCHEMA).parquet(options.requests)
    return headers, RequestFiles(
        options.manifests, options.access_files, options.masking_files
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run one query."""
    result = queries.get_query_registry()[options.query](spark, options.warehouse)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, False)


def _configure_tables(spark: SparkSession, options: Namespace) -> int:
    """Configure all projects whose nodes and rules are loaded as tables."""
    store = _open_store(spark, options)
    script = configure.configure_tables(
        store,
        options.run_time,
        with_access=options.with_access,
        with_masking=options.with_masking,
        dry_run=options.dry_run,
    )
    return _summarise(script, store, options)


def _configure_project(spark: SparkSession, options: Namespace) -> int:
    """Configure one project from its manifest and rule files."""
    store = _open_store(spark, options)
    script = configure.configure_project(
        options.project,
        RequestFiles(options.manifest, options.access_file, options.masking_file),
        store,
        options.run_time,
        with_access=options.with_access,
        with_masking=options.with_masking,
        database_override=options.database,
        dry_run=options.dry_run,
    )
    return _summarise(script, store, options)


def _configure_requests(spark: SparkSession, options: Namespace) -> int:
    """Configure many projects, each from the files of its newest request."""
    store = _open_store(spark, options)
    script = configure.configure_from_folders(
        *_load_requests(spark, options),
        store,
        options.run_time,
        dry_run=options.dry_run,
    )
    return _summarise(script, store, options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Turn the files of many requests into tables of nodes, access rules and masked columns."""
    requests = load_requests(*_load_requests(spark, options))
    ingest.ingest_manifests(requests, f"{options.output}/manifests")
    if options.access_files:
        ingest.ingest_access_files(requests, f"{options.output}/access")
    if options.masking_files:
        ingest.ingest_masking_files(requests, f"{options.output}/masking")


def _run_hooks(spark: SparkSession, options: Namespace) -> None:
    """Write the grant and attach scripts of all builds in model_runs."""
    store = _open_store(spark, options)
    hooks.run_grant_hooks(store, options.output)
    hooks.run_mask_hooks(store, options.output)


def _process_new_builds(spark: SparkSession, options: Namespace) -> None:
    """Log the grants and attaches of the builds that reached model_runs since the last call."""
    store = _open_store(spark, options)
    PostHooks(store, options.output).catch_up(store.warehouse.stream("model_runs"))


def _reapply_grants(spark: SparkSession, options: Namespace) -> None:
    """Write scripts that issue every stored grant again."""
    bulk_access.reapply_all_grants(_open_store(spark, options), options.output)


def _revoke_grants(spark: SparkSession, options: Namespace) -> None:
    """Write scripts that take back every stored grant, or those of some identities."""
    schema = "identity_type string, identity_name string"
    identity_filter = options.identity and create_literal_df(
        spark, options.identity, schema
    )
    bulk_access.revoke_all_grants(
        _open_store(spark, options), options.output, identity_filter
    )


def _run_table_hook(spark: SparkSession, options: Namespace) -> None:
    """Write the script that restores the grants and masks of one table after its build."""
    build = hooks.Build(
        options.project, *options.table, options.materialization, options.full_refresh
    )
    hooks.run_table_hooks(_open_store(spark, options), build, options.output)


def _repair_policies(spark: SparkSession, options: Namespace) -> None:
    """Write scripts that give retyped columns the masking policies of their present type."""
    repair.repair_retyped_policies(_open_store(spark, options), options.output)


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Write scripts that bring the privileges that are really held in line with the rules."""
    privileges.reconcile_privileges(
        _open_store(spark, options), options.output, dry_run=options.dry_run
    )


def _derive_rules(spark: SparkSession, options: Namespace) -> None:
    """Write each project an access file that describes the privileges held on its tables."""
    privileges.derive_access_files(Warehouse(spark, options.warehouse), options.output)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of a table in which the columns that its project's rules list are masked."""
    source_df = spark.read.parquet(options.source)
    masks = publish.resolve_table_masks(
        Warehouse(spark, options.warehouse),
        options.project,
        tuple(options.table),
        source_df.schema,
        on_unsupported=options.on_unsupported,
    )
    publish.publish_masked_table(source_df, masks, options.output)
    for name, outcome, _ in masks.outcomes:
        print(f"{name}: {outcome}")


def _summarise(script: DataFrame, store: GovernanceStore, options: Namespace) -> int:
    if options.dry_run:
        script = checkpoint(script)
    counts = dict(script.groupBy("phase").count().orderBy("phase").collect())
    print(
        ", ".join(f"{phase}: {count}" for phase, count in counts.items())
        or "nothing to change"
    )
    if not options.dry_run:
        run = store.run(options.run_time)
        if run.policy_scripts.exists():
            print(f"policy scripts, to run first: {run.policy_scripts.location()}")
        print(f"scripts: {run.scripts.location()}\nreports: {run.folder}")
    elif options.output:
        print(f"scripts: {Scripts(store.spark, options.output).write(script)}")
    elif counts.keys() - {"error"}:
        statements = script.where("phase != 'error'")
        statements.orderBy("project_name", phase_order(), "statement").show(
            MAX_DISPLAY_ROWS, False
        )
    if "error" in counts:
        script.where("phase = 'error'").select("project_name", "statement").show(
            MAX_DISPLAY_ROWS, False
        )
    if (
        options.dry_run
        and not options.output
        and sum(counts.values()) > MAX_DISPLAY_ROWS
    ):
        print("use --output to get every statement and error")
    return int("error" in counts)
