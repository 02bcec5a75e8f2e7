"""Command-line interface with one subcommand per job, plus ``query`` to run named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dicom import EXAMPLE_UID_ROOT
from medweave.functions.documents import PUBLIC_SITE
from medweave.functions.draws import cycle
from medweave.jobs.archive import Archive
from medweave.jobs.dicom_files import export_instances, load_instances
from medweave.jobs.documents import (
    convert_changed_documents,
    convert_documents,
    download_documents,
    mine_citations,
)
from medweave.jobs.exam_files import save_exam_files
from medweave.jobs.graph_folders import update_folders
from medweave.jobs.inventory import sync_inventory
from medweave.jobs.latency import report_latency
from medweave.jobs.lineage import update_graph
from medweave.jobs.original_files import OriginalFileArchive
from medweave.jobs.refresh import refresh_lineage
from medweave.jobs.registry import load_registry
from medweave.jobs.sending import DEFAULT_ASSOCIATIONS, send_instances
from medweave.operators import synthetic
from medweave.operators.instances import DEFAULT_SEED
from medweave.operators.registry import DEFAULT_SINCE
from medweave.plans import (
    citations,
    collection,
    imaging,
    latency,
    lineage,
    models,
    streams,
)
from medweave.sources.dicom_files import COMMON_KEYWORDS
from medweave.sources.dicom_format import Element
from medweave.sources.images import scan_images
from medweave.sources.manifest import list_current_files
from medweave.sources.paths import require_path
from medweave.sources.pdf_tools import INSTALLED_TOOLS, PLAIN_TOOLS
from medweave.sources.receiver import Receiver
from medweave.sources.scratch import clear_scratch
from medweave.sources.shards import DEFAULT_DIGITS, enable_sharding
from medweave.sources.snapshots import read_graph, write_graph, write_single_document
from medweave.sources.tables import SCHEMAS, save_table
from medweave.sources.timing_logs import scan_run_totals
from medweave.sources.versions import resolve_read_path
from medweave.sources.web import DEFAULT_PARALLELISM

_TOOLS = {"installed": INSTALLED_TOOLS, "plain": PLAIN_TOOLS}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            citations,
            lineage,
            latency,
            imaging,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _override(text: str) -> tuple[str, str]:
    keyword, value = text.split("=", 1)
    return keyword, value


def _keyword(text: str) -> tuple[str, Element]:
    keyword, tag, vr = text.split(":")
    return keyword, (int(tag, 16), vr)


_OPTIONS = {
    "--releases": {
        "required": True,
        "help": "folder of zipped registry releases, or the web address of one",
    },
    "--store": {
        "required": True,
        "help": "the document store, which keeps documents in raw/",
    },
    "--source": {"required": True, "help": "folder to read"},
    "--output": {"required": True, "help": "folder for the results"},
    "--mined": {"help": "an edge list that lies outside the source folder"},
    "--snapshots": {"help": "folder of graph snapshots for a new store to start from"},
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--since": {
        "type": date.fromisoformat,
        "default": DEFAULT_SINCE,
        "help": "collect decisions after this day",
    },
    "--site": {
        "default": PUBLIC_SITE,
        "help": "address under which the summaries are published",
    },
    "--parallelism": {
        "type": int,
        "default": DEFAULT_PARALLELISM,
        "help": "requests in flight at once",
    },
    "--tools": {
        "choices": _TOOLS,
        "default": "installed",
        "help": "what reads the PDFs",
    },
    "--dry-run": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "only count the work",
    },
    "--changed": {
        "action": "store_true",
        "help": "skip the documents that an earlier such run has converted",
    },
    "--count": {"type": int, "default": 1, "help": "how many to generate"},
    "--num-images": {
        "type": int,
        "default": synthetic.DEFAULT_EXAM_SIZE,
        "help": "images per exam",
    },
    "--requests": {
        "help": "Parquet table of exam requests, in place of a count of like exams"
    },
    "--images": {"help": "folder of image files to take pixels from"},
    "--image": {
        "action": "append",
        "help": "a path within that folder, to use only some images; may be repeated",
    },
    "--archive": {
        "action": "store_true",
        "help": "the source is an archive's folder, not a table of instances",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the same seed gives the same rows",
    },
    "--uid-root": {"default": EXAMPLE_UID_ROOT, "help": "the root of all UIDs made"},
    "--set": {
        "type": _override,
        "action": "append",
        "default": [],
        "metavar": "KEYWORD=VALUE",
    },
    "--keyword": {
        "type": _keyword,
        "action": "append",
        "default": [],
        "help": "one more to save, as KVP:00180060:DS",
    },
    "--digits": {
        "type": int,
        "default": DEFAULT_DIGITS,
        "help": "hex digits that name a shard",
    },
    "--files-per-shard": {
        "type": float,
        "help": "take one more digit at this many; inf for never",
    },
    "--single": {
        "action": "store_true",
        "help": "write one document, graph.json, in place of shards",
    },
    "--receipts": {
        "help": "Parquet table of each file's file_path, received_at and arrival_id"
    },
    "--address": {"required": True, "help": "the receiver's host"},
    "--port": {"type": int, "default": Receiver().port, "help": "the receiver's port"},
    "--pdu-size": {
        "type": int,
        "default": Receiver().pdu_size,
        "help": "bytes in a network chunk",
    },
    "--timeout": {
        "type": float,
        "default": Receiver().timeout,
        "help": "seconds to wait for the receiver",
    },
    "--associations": {
        "type": int,
        "default": DEFAULT_ASSOCIATIONS,
        "help": "sends under way at once",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the instances that the output's log shows as stored",
    },
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).count().sort(*columns)


def _get_fetch_options(args: argparse.Namespace) -> dict:
    return {
        "since": args.since,
        "dry_run": args.dry_run,
        "site": args.site,
        "parallelism": args.parallelism,
    }


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load zipped registry releases into a table."""
    print(load_registry(spark, args.releases, args.output).count(), "records")


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the summaries missing from the document store."""
    result = download_documents(
        spark, args.releases, args.store, **_get_fetch_options(args)
    )
    _print_rows(result if args.dry_run else _count_by(result, "outcome"))


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of documents to text files."""
    convert = convert_changed_documents if args.changed else convert_documents
    result = convert(
        spark, args.source, args.output, dry_run=args.dry_run, tools=_TOOLS[args.tools]
    )
    _print_rows(result if args.dry_run else _count_by(result, "route", "ok"))


def _mine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract citations from a folder of text files and write them as an edge list."""
    print(mine_citations(spark, args.source, args.output).count(), "citations")


def _update_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder's edge lists into its snapshots, writing the graph to a new folder."""
    _print_rows(
        _count_by(
            update_graph(spark, args.source, args.output, args.mined), "kind", "is_new"
        )
    )


def _update_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an updated graph.json snapshot next to the previous snapshot in each working folder."""
    _print_rows(_count_by(update_folders(spark, args.source, args.output), "kind"))


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the manifest of a document or text folder to reduce file listing in later jobs."""
    require_path(spark, args.source)
    print(list_current_files(spark, args.source, keep=True).count(), "files")


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enable sharding for new files in a document or text folder, so they can be listed in parallel."""
    print(
        16 ** enable_sharding(spark, args.source, args.digits, args.files_per_shard),
        "shards",
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the files added, changed or removed since the store's last inventory."""
    _print_rows(_count_by(sync_inventory(spark, args.store), "change"))


def _export_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the graph from a snapshot folder as evenly sized shards or a single JSON document."""
    graph = read_graph(spark, args.source)
    if args.single:
        write_single_document(graph, f"{args.output}/graph.json")
    else:
        write_graph(graph, args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download, convert, mine and merge in one job, resuming any interrupted run."""
    result = refresh_lineage(
        args.releases,
        args.store,
        saved_edges=read_graph(spark, args.snapshots).edges if args.snapshots else None,
        tools=_TOOLS[args.tools],
        **_get_fetch_options(args),
    )
    _print_rows(result if args.dry_run else _count_by(result, "is_new"))


def _latency_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a summary line for each timing log, ordered by sweep and size."""
    _print_rows(
        report_latency(spark, args.source, args.output).select(
            "report_line", "file_path"
        )
    )


def _run_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the wall-clock time of each configuration in each sweep."""
    _print_rows(
        scan_run_totals(spark, args.source)
        .select("file_path", "wall_seconds")
        .sort("file_path")
    )


def _load_image_pool(spark: SparkSession, folder: str | None) -> DataFrame:
    return (
        scan_images(spark, folder)
        if folder
        else spark.createDataFrame([], SCHEMAS["source_images"])
    )


def _generate_instances(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a table of standalone synthetic instances."""
    config = synthetic.Recipe(args.seed, args.uid_root)
    pool = _load_image_pool(spark, args.images)
    image_path = cycle(args.image, F.col("instance_no")) if args.image else None
    instances = synthetic.generate_instances(
        spark, args.count, pool, config, image_path, **dict(args.set)
    )
    print(save_table(instances, args.output, "instances").count(), "instances")


def _build_exam_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.requests:
        return spark.read.schema(SCHEMAS["exam_requests"]).parquet(args.requests)
    return synthetic.exam_requests(spark, args.count, args.num_images, "", args.image)


def _generate_exams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a table of synthetic exams and a table of their instances."""
    config = synthetic.Recipe(args.seed, args.uid_root)
    requests = _build_exam_requests(spark, args)
    exams = save_table(
        synthetic.generate_exams(requests, config, **dict(args.set)),
        args.output,
        "exams",
    )
    instances = synthetic.expand_exams(
        exams, _load_image_pool(spark, args.images), config
    )
    print(save_table(instances, args.output, "instances").count(), "instances")


def _save_exams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic exams as DICOM files and print file counts grouped by the keywords that could not be saved."""
    config = synthetic.Recipe(args.seed, args.uid_root)
    keywords = COMMON_KEYWORDS | dict(args.keyword)
    requests = _build_exam_requests(spark, args)
    pool = _load_image_pool(spark, args.images)
    _print_rows(
        _count_by(
            save_exam_files(
                requests, pool, args.output, config, keywords, **dict(args.set)
            ),
            "lost_keys",
        )
    )


def _read_instances(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.archive:
        return Archive(spark, args.source).instances()
    return spark.read.parquet(resolve_read_path(spark, args.source))


def _export_dicom(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export an instance table or archive as DICOM files."""
    export_log = export_instances(
        _read_instances(spark, args), args.output, keywords=dict(args.keyword)
    )
    _print_rows(_count_by(export_log, "transfer_syntax_uid"))


def _send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send instances from a table or archive to a receiver and log each transfer's duration."""
    receiver = Receiver(args.address, args.port, args.pdu_size, args.timeout)
    instances = _read_instances(spark, args)
    send_log = send_instances(
        instances,
        args.output,
        receiver,
        parallelism=args.associations,
        resume=args.resume,
    )
    _print_rows(_count_by(send_log, "outcome"))


def _archive_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a directory tree of DICOM files, unmodified, into an archive of original files."""
    OriginalFileArchive(spark, args.output).take_in(
        args.source, spark.read.parquet(args.receipts) if args.receipts else None
    )


def _restore_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore every file from an archive of original files exactly as it was received."""
    require_path(spark, args.source)
    print(OriginalFileArchive(spark, args.source).restore(args.output).count(), "files")


def _load_dicom(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a directory tree of DICOM files into an instance table."""
    _print_rows(
        _count_by(
            load_instances(spark, args.source, args.output).fillna("loaded", "fault"),
            "fault",
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables and save its output to the "result" table."""
    query = get_named_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, output=args.output)
        if accepts_output
        else query(spark, args.data)
    )
    save_table(result, args.output, "result").show()


_FETCH_OPTIONS = "--releases --store --since --site --parallelism --dry-run"
_GENERATE_OPTIONS = "--count --images --image --seed --uid-root --set --output"
_COMMANDS = {
    "load-registry": (_load_registry, "--releases --output"),
    "download": (_download, _FETCH_OPTIONS),
    "convert": (_convert, "--source --output --tools --changed --dry-run"),
    "mine": (_mine, "--source --output"),
    "update-graph": (_update_graph, "--source --mined --output"),
    "update-folders": (_update_folders, "--source --output"),
    "index": (_index, "--source"),
    "shard": (_shard, "--source --digits --files-per-shard"),
    "inventory": (_inventory, "--store"),
    "export-graph": (_export_graph, "--source --single --output"),
    "refresh": (_refresh, f"{_FETCH_OPTIONS} --tools --snapshots"),
    "latency-report": (_latency_report, "--source --output"),
    "run-totals": (_run_totals, "--source"),
    "generate-instances": (_generate_instances, _GENERATE_OPTIONS),
    "generate-exams": (_generate_exams, f"{_GENERATE_OPTIONS} --num-images --requests"),
    "save-exams": (
        _save_exams,
        f"{_GENERATE_OPTIONS} --num-images --requests --keyword",
    ),
    "export-dicom": (_export_dicom, "--source --archive --keyword --output"),
    "send": (
        _send,
        "--source --archive --address --port --pdu-size --timeout --associations --resume --output",
    ),
    "archive-files": (_archive_files, "--source --receipts --output"),
    "restore-files": (_restore_files, "--source --output"),
    "load-dicom": (_load_dicom, "--source --output"),
    "query": (_query, "name --data --output"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, setting ``run`` to the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="medweave")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in a session configured by ``spark-submit``, then remove its scratch tables."""
    args = parse_arguments(argv)
    logging.basicConfig()
    logging.getLogger("medweave").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("medweave")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        args.run(spark, args)
    finally:
        clear_scratch(spark)
