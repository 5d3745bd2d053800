"""Tag analytics and rating prediction on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tagloom.functions.hashing import DEFAULT_SEED
from tagloom.jobs.backtest import Backtest, run_backtest
from tagloom.jobs.erasure import TagStore, erase_users
from tagloom.jobs.grid_search import DEFAULT_RANKS, DEFAULT_REG_PARAMS, search_grid
from tagloom.jobs.ingest import ingest_files
from tagloom.jobs.neighbour_model import build_neighbour_model
from tagloom.jobs.rating_core import publish_rating_core
from tagloom.jobs.rating_split import DEFAULT_SPLIT_WEIGHTS, split_rating_files
from tagloom.jobs.rmse_curves import build_rmse_curves
from tagloom.jobs.tag_profiles import build_tag_profiles
from tagloom.operators.factorization import FactorModel, settings_grid
from tagloom.operators.item_neighbours import NeighbourSettings
from tagloom.operators.profiles import CLOUD_SIZE, tag_clouds
from tagloom.operators.similarity import DEFAULT_THRESHOLD
from tagloom.operators.tuning_logs import CHARTED_REG_PARAMS
from tagloom.parallel import DEFAULT_PARALLELISM
from tagloom.plans.directory import discover_queries, run_query
from tagloom.session import build_session
from tagloom.sources import files
from tagloom.sources.exchange import ITEM_TAGS, USER_TAGS
from tagloom.sources.feeds import FEEDS
from tagloom.sources.lines import read_stop_words
from tagloom.sources.scratch import scratch_scope, write_table
from tagloom.sources.tables import read_table
from tagloom.streaming.job import StreamJob
from tagloom.streaming.matches import TagRatingMatches
from tagloom.streaming.ratings import CurrentRatings, PredictionError, UserTagWeights
from tagloom.streaming.tag_counts import ItemTagCounts, WeeklyTagCounts

Command = Callable[[SparkSession, argparse.Namespace], None]

_STOP_WORDS_HELP = "file of one word per line (default: a standard English list)"


def _run_tag_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build merged tags, item tag counts and user tag profiles from raw files."""
    stop_words = read_stop_words(spark, args.stop_words)
    build_tag_profiles(
        spark, args.tags, args.ratings, args.output, stop_words, args.threshold
    )


def _run_tag_clouds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write per-user tag cloud data to OUTPUT/clouds."""
    weights_df = USER_TAGS.read(spark, args.weights)
    if args.users:
        weights_df = weights_df.where(weights_df.user_id.isin(args.users))
    write_table(tag_clouds(weights_df, args.size), files.join(args.output, "clouds"))


def _run_split_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Randomly split raw rating files into train and test sets."""
    split_rating_files(spark, args.ratings, args.output, args.shares, args.seed)


def _run_grid_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log the held-out error of a factor model for every rank and regularisation value."""
    grid = settings_grid(args.ranks, args.reg_params)
    search_grid(
        spark, args.ratings, args.output, grid, args.seed, args.parallelism, args.test
    )


def _run_rmse_curves(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build RMSE-by-rank curves from tuning logs."""
    build_rmse_curves(spark, args.logs, args.output, args.reg_params)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw files into a typed table and quarantine invalid lines."""
    ingest_files(spark, FEEDS[args.feed], args.input, args.output)


def _run_rating_core(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the k-core of the user-item rating graph, and the excluded data separately."""
    ratings_df = read_table(spark, args.data, "ratings")
    publish_rating_core(ratings_df, args.output, args.min_items, args.min_users)


def _run_item_neighbours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each item's nearest neighbours and use them to predict held-out ratings."""
    settings = NeighbourSettings(args.neighbours, args.min_users)
    build_neighbour_model(
        read_table(spark, args.data, "ratings"), args.output, settings
    )


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate three recommenders against the items users liked on or after a cutoff date."""
    run_backtest(
        spark,
        args.data,
        args.output,
        args.cutoff,
        Backtest(args.size, args.liked_rating),
    )


def _run_build_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a store of events and derived tag tables that supports user erasure."""
    tables = map(
        partial(read_table, spark, args.data), ["tag_events", "ratings", "stop_words"]
    )
    TagStore.build(args.output, *tables, args.threshold, args.buckets)


def _run_erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase users from the store in OUTPUT and write the changed weights to OUTPUT/changes."""
    users = args.users or spark.read.csv(
        args.users_file, "user_id bigint", mode="FAILFAST"
    )
    erase_users(spark, args.output, users)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a directory of tables and write OUTPUT/result."""
    result_df = run_query(spark, args.name, args.data, args.output)
    write_table(result_df, files.join(args.output, "result"))


def _run_streaming_job(
    job_type: type[StreamJob], spark: SparkSession, args: argparse.Namespace
) -> None:
    """Build a streaming job from the CLI options that match its field names, and run it."""
    readers = {
        "stop_words": read_stop_words,
        "item_tags": ITEM_TAGS.read,
        "model": FactorModel.load,
    }
    options = {
        name: readers[name](spark, value) if name in readers else value
        for name, value in vars(args).items()
        if name in {field.name for field in fields(job_type)}
    }
    job = job_type(spark, output_dir=args.output, **options)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _describe_queries() -> str:
    lines = [
        f"  {name}\n      {query.__doc__}"
        for name, query in sorted(discover_queries().items())
    ]
    return "queries:\n" + "\n".join(lines)


def _add_command(
    subparsers: argparse.Action,
    name: str,
    run: Command,
    summary: str = "",
    **path_options: str,
) -> argparse.ArgumentParser:
    """Add a subcommand with a required option for each input path and for the output path."""
    summary = summary or run.__doc__
    sub = subparsers.add_parser(name, help=summary, description=summary)
    for option, help_text in {**path_options, "output": "folder to write to"}.items():
        sub.add_argument(f"--{option.replace('_', '-')}", required=True, help=help_text)
    sub.set_defaults(run=run)
    return sub


def _add_batch_commands(subparsers: argparse.Action) -> None:
    ratings_help = "file or folder of user::item::rating lines"
    tags_help = "file or folder of user,item,tag,ts lines"

    sub = _add_command(
        subparsers,
        "tag-profiles",
        _run_tag_profiles,
        tags=tags_help,
        ratings=ratings_help,
    )
    sub.add_argument("--stop-words", help=_STOP_WORDS_HELP)
    sub.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    weights_help = "file or folder of user::tag::weight lines"
    sub = _add_command(subparsers, "tag-clouds", _run_tag_clouds, weights=weights_help)
    sub.add_argument(
        "--users", type=int, nargs="+", help="user ids (default: everyone)"
    )
    sub.add_argument("--size", type=int, default=CLOUD_SIZE, help="tags per cloud")

    sub = _add_command(
        subparsers, "split-ratings", _run_split_ratings, ratings=ratings_help
    )
    shares_help = "weights of train and test, or of train, validation and test"
    sub.add_argument(
        "--shares",
        type=float,
        nargs="+",
        default=DEFAULT_SPLIT_WEIGHTS,
        help=shares_help,
    )
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)

    sub = _add_command(
        subparsers, "search-grid", _run_grid_search, ratings=ratings_help
    )
    sub.add_argument(
        "--test", help="held-out rating files (default: split --ratings by key)"
    )
    sub.add_argument("--ranks", type=int, nargs="+", default=DEFAULT_RANKS)
    sub.add_argument("--reg-params", type=float, nargs="+", default=DEFAULT_REG_PARAMS)
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED, help="seed of the split")
    sub.add_argument(
        "--parallelism", type=int, default=DEFAULT_PARALLELISM, help="fits at a time"
    )

    sub = _add_command(
        subparsers,
        "rmse-curves",
        _run_rmse_curves,
        logs="file or folder of tuning logs",
    )
    sub.add_argument("--reg-params", type=float, nargs="+", default=CHARTED_REG_PARAMS)

    sub = _add_command(
        subparsers, "ingest", _run_ingest, input="file or folder of raw lines"
    )
    sub.add_argument("feed", choices=sorted(FEEDS))


def _add_table_commands(subparsers: argparse.Action) -> None:
    data_help = "folder of NAME.parquet tables"

    sub = _add_command(subparsers, "rating-core", _run_rating_core, data=data_help)
    sub.add_argument(
        "--min-items", type=int, default=10, help="items that a user needs"
    )
    sub.add_argument(
        "--min-users", type=int, default=10, help="raters that an item needs"
    )

    sub = _add_command(
        subparsers, "item-neighbours", _run_item_neighbours, data=data_help
    )
    sub.add_argument(
        "--neighbours", type=int, default=NeighbourSettings.k, help="per item"
    )
    min_users_help = "raters that neighbours must share"
    sub.add_argument(
        "--min-users",
        type=int,
        default=NeighbourSettings.min_users,
        help=min_users_help,
    )

    sub = _add_command(subparsers, "backtest", _run_backtest, data=data_help)
    sub.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="as YYYY-MM-DD"
    )
    sub.add_argument("--size", type=int, default=Backtest.k, help="items per list")
    sub.add_argument("--liked-rating", type=float, default=Backtest.liked_rating)

    sub = _add_command(subparsers, "build-store", _run_build_store, data=data_help)
    sub.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    sub.add_argument(
        "--buckets", type=int, help="per table (default: the shuffle partitions)"
    )

    sub = _add_command(subparsers, "erase-users", _run_erase_users)
    users_group = sub.add_mutually_exclusive_group(required=True)
    users_group.add_argument("--users", type=int, nargs="+", help="user ids")
    users_group.add_argument(
        "--users-file", help="file or folder with one user id per line"
    )

    sub = _add_command(subparsers, "query", _run_query, data=data_help)
    sub.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    sub.epilog, sub.formatter_class = (
        _describe_queries(),
        argparse.RawDescriptionHelpFormatter,
    )


def _add_stream_commands(subparsers: argparse.Action) -> None:
    def add_job(
        name: str, job_type: type[StreamJob], **path_options: str
    ) -> argparse.ArgumentParser:
        summary = job_type.__doc__.splitlines()[0]
        sub = _add_command(
            subparsers,
            f"stream-{name}",
            partial(_run_streaming_job, job_type),
            summary,
            **path_options,
        )
        sub.add_argument(
            "--every", help="keep running, e.g. '1 minute' (default: catch up, stop)"
        )
        sub.add_argument(
            "--max-files-per-batch", type=int, default=job_type.max_files_per_batch
        )
        return sub

    ratings_help = "folder of Parquet ratings"
    tags_help = "folder of Parquet tag events"
    for sub in (
        add_job("item-tags", ItemTagCounts, inbox="folder of raw tag files"),
        add_job("weekly-tags", WeeklyTagCounts, inbox=tags_help),
    ):
        sub.add_argument("--stop-words", help=_STOP_WORDS_HELP)
    add_job("current-ratings", CurrentRatings, inbox=ratings_help)
    add_job(
        "user-tags",
        UserTagWeights,
        inbox=ratings_help,
        item_tags="folder of item::tag::freq lines",
    )
    add_job(
        "prediction-error",
        PredictionError,
        inbox=ratings_help,
        model="folder of a stored model",
    )
    add_job(
        "matches", TagRatingMatches, tags_inbox=tags_help, ratings_inbox=ratings_help
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected ``Command`` as ``run``."""
    parser = argparse.ArgumentParser(prog="tagloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_batch_commands(subparsers)
    _add_table_commands(subparsers)
    _add_stream_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    spark = build_session(master=args.master, settings=dict(args.conf))
    with scratch_scope(spark):
        args.run(spark, args)
