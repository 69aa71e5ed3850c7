"""Command-line interface for enrichment, benchmark sweeps, built-in queries, raw file ingestion and streaming jobs."""

import inspect
import json
import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from knotwork.operators import deliveries, louvain, pagerank, sampling, score_reports
from knotwork.plans import ingestion, sweeps
from knotwork.plans.enrichment import EnrichmentJob
from knotwork.queries.catalog import QUERIES
from knotwork.queries.retrieval import retrieve_from_published_run
from knotwork.session import build_session
from knotwork.sources.files import publish_csv, publish_json_lines, publish_parquet
from knotwork.sources.graph_files import READERS, load_graph, read_graph_tables
from knotwork.sources.line_files import read_delivery
from knotwork.sources.tables import read_tables
from knotwork.streaming.feed_monitors import FeedHealth, InlinkBursts
from knotwork.streaming.graph_state import LiveComponents, LiveDegrees, VertexUpsert
from knotwork.streaming.questions import QuestionAnchors

STEPS = {
    "all": EnrichmentJob.run,
    "check-input": EnrichmentJob.check_input,
    "score": EnrichmentJob.score,
    "communities": EnrichmentJob.detect_communities,
    "summary": EnrichmentJob.summarize,
    "top": EnrichmentJob.show_top,
    "charts": EnrichmentJob.publish_charts,
    "check-output": EnrichmentJob.check_deliverables,
}

STREAMS = {
    "vertices": VertexUpsert,
    "degrees": LiveDegrees,
    "components": LiveComponents,
    "bursts": InlinkBursts,
    "health": FeedHealth,
    "anchors": QuestionAnchors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a short error message on invalid arguments, failed checks or missing files."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("knotwork").setLevel(logging.INFO)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _create_session(args: Namespace) -> SparkSession:
    return build_session(args.cores, dict(args.conf or []))


def _enrich(args: Namespace) -> None:
    """Compute the PageRank and community of every vertex, and publish the results as JSON Lines."""
    job = EnrichmentJob(
        _create_session(args),
        args.vertices,
        args.edges,
        args.output,
        input_format=args.format,
        reset_probability=args.reset_probability,
        iterations=args.iterations,
        top_count=args.top,
        resolution=args.resolution,
        louvain=louvain.Louvain(args.seed),
        strict=args.strict,
    )
    STEPS[args.step](job)


def _sweep(args: Namespace) -> None:
    """Benchmark PageRank and Louvain across sample sizes, and PageRank across partition counts."""
    inputs = _create_session(args), args.vertices, args.edges, args.format
    runner = sweeps.SweepRunner(
        args.output, args.reset_probability, args.iterations, louvain.Louvain(args.seed)
    )
    runner.by_scale(load_graph(*inputs), args.fractions, args.seed).show()
    runner.by_partitions(*read_graph_tables(*inputs), args.partitions).show()


def _retrieve(args: Namespace) -> None:
    """Retrieve entities for each question from the vertices of a previous `enrich` run, without recomputing scores."""
    entities = retrieve_from_published_run(
        _create_session(args), args.data, run_dir=args.published
    )
    publish_json_lines(entities, f"{args.output}/retrieved_entities").show(truncate=40)


def _list(args: Namespace) -> None:
    """List the built-in queries with their parameters."""
    print("\n".join(map(_description, QUERIES.values())))


def _query(args: Namespace) -> None:
    """Run a built-in query on a folder of tables, show the result and optionally save it."""
    query = QUERIES[args.name]
    params = dict(args.set or [])
    if unknown := sorted(params.keys() - _get_parameter_defaults(query).keys()):
        raise ValueError(f"{args.name} has no parameter {', '.join(unknown)}")
    if "output_dir" in inspect.signature(query).parameters:
        params["output_dir"] = args.output
    result = query(_create_session(args), args.data, **params)
    if args.output:
        result = publish_parquet(result, f"{args.output}/result")
    result.show(truncate=40)


def _audit(args: Namespace) -> None:
    """Audit a delivery for schema drift and for files that would fail a strict load."""
    lines = read_delivery(_create_session(args), args.delivery, deliveries.FIELDS)
    publish_csv(deliveries.audit_files(lines), f"{args.output}/file_audit").filter(
        "NOT loadable"
    ).show(truncate=40)
    publish_csv(deliveries.schema_drift(lines), f"{args.output}/schema_drift").show(
        truncate=40
    )


def _merge(args: Namespace) -> None:
    """Concatenate each folder's part files in order, dropping blank lines."""
    lines = read_delivery(_create_session(args), args.delivery, args.folders)
    ingestion.merge_folders(lines, f"{args.output}/merged", args.folders)


def _load(args: Namespace) -> None:
    """Load a delivery of raw JSON Lines into tables, quarantining invalid lines."""
    vertices = ingestion.load_vertices(
        _create_session(args), args.delivery, args.output, args.strict
    )
    ingestion.load_edges(vertices, args.delivery, args.output, args.strict)


def _stream(args: Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a landing folder."""
    job_type = STREAMS[args.job]
    if job_type.fixed_tables and not args.data:
        raise ValueError(
            f"{args.job} needs --data with the tables {', '.join(job_type.fixed_tables)}"
        )
    spark = _create_session(args)
    job = job_type(
        spark, args.output, *read_tables(spark, args.data, *job_type.fixed_tables)
    )
    if args.every:
        job.start(args.landing, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.landing)
        job.result().show(truncate=40)


def _description(query: Callable) -> str:
    defaults = "".join(
        f" [{name}={json.dumps(value)}]"
        for name, value in _get_parameter_defaults(query).items()
    )
    return f"{query.__name__}{defaults}\n    {inspect.getdoc(query).splitlines()[0]}"


def _get_parameter_defaults(query: Callable) -> dict:
    """Return the defaults of the parameters that `--set` can override."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    return {
        parameter.name: parameter.default
        for parameter in optional_params
        if parameter.name != "output_dir"
    }


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name, value


def _setting(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except ValueError:
        raise ArgumentTypeError(
            f"expected NAME=VALUE with a JSON value, not {text!r}"
        ) from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="knotwork", description="Knowledge-graph analytics on Spark."
    )
    parser.add_argument(
        "--cores", help="run on this many local cores; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> Callable:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, **help_kwargs, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    def add_graph_command(name: str, handler: Callable[[Namespace], None]) -> Callable:
        add_arg = add_command(name, handler)
        add_arg("vertices", help="file or folder with id, name and type")
        add_arg("edges", help="file or folder with src, dst, relation and source")
        add_arg("output", help="folder for the published results")
        add_arg(
            "--format", choices=READERS, default="json", help="format of both inputs"
        )
        add_arg(
            "--reset-probability",
            type=float,
            default=pagerank.RESET_PROBABILITY,
            help="of PageRank",
        )
        add_arg(
            "--iterations", type=int, default=pagerank.ITERATIONS, help="of PageRank"
        )
        return add_arg

    def add_delivery_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> Callable:
        add_arg = add_command(name, handler)
        add_arg(
            "delivery",
            help="folder with `vertices` and `edges` folders of JSON Lines files",
        )
        add_arg("output", help="folder for the results")
        return add_arg

    add_arg = add_graph_command("enrich", _enrich)
    add_arg(
        "--step",
        choices=STEPS,
        default="all",
        help="run one step, reading what the earlier ones wrote",
    )
    add_arg(
        "--top",
        type=int,
        default=score_reports.TOP_COUNT,
        help="length of the top list",
    )
    add_arg(
        "--resolution",
        type=float,
        default=1.0,
        help="higher values give smaller communities",
    )
    add_arg("--seed", type=int, default=louvain.SEED, help="of community detection")
    add_arg(
        "--strict",
        action="store_true",
        help="fail on null keys, repeated ids or dangling edges",
    )

    add_arg = add_graph_command("sweep", _sweep)
    add_arg(
        "--fractions",
        type=float,
        nargs="*",
        default=sampling.FRACTIONS,
        help="shares of the vertices to sample",
    )
    add_arg(
        "--partitions",
        type=int,
        nargs="*",
        default=sweeps.PARTITION_COUNTS,
        help="partition counts to compare",
    )
    add_arg(
        "--seed",
        type=int,
        default=sampling.SEED,
        help="of the samples and of community detection",
    )

    add_arg = add_command("retrieve", _retrieve)
    add_arg("published", help="output folder of an earlier `enrich`")
    add_arg(
        "data", help="folder with the questions, entity_lookup and candidates tables"
    )
    add_arg("output", help="folder for the results")

    add_command("list", _list)

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that `list` prints",
    )
    add_arg("data", help="folder with one NAME.parquet per input table")
    add_arg(
        "--output", help="folder for the query's published files and its `result` table"
    )
    add_arg(
        "--set",
        type=_setting,
        action="append",
        metavar="NAME=VALUE",
        help="change a parameter of the query",
    )

    add_delivery_command("audit", _audit)

    add_arg = add_delivery_command("merge", _merge)
    add_arg(
        "--folders",
        nargs="+",
        default=list(deliveries.FIELDS),
        help="the folders to merge",
    )

    add_arg = add_delivery_command("load", _load)
    add_arg(
        "--strict",
        action="store_true",
        help="fail on a line that is malformed or lacks its key",
    )

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=STREAMS, help="what to keep current")
    add_arg("landing", help="folder in which new files arrive")
    add_arg("output", help="folder for the job's tables and checkpoint")
    add_arg("--data", help="folder with the tables that the job starts from")
    add_arg(
        "--every",
        help="keep running with this interval, such as '1 minute', instead of catching up once",
    )
    return parser
