"""Run a job over a feed of tweets.

Streaming jobs work through the files that are waiting and then stop, unless --every is given.
Running one again with the same --output resumes it.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import (
    actors,
    batch_counts,
    batch_reports,
    branches,
    diagnostics,
    drafts,
    estimates,
    filters,
    generation,
    ingestion,
    learning,
    live_state,
    merged_report,
    network,
    places,
    quality,
    stores,
    tallies,
    trends,
    user_code,
    user_folds,
)
from feedmill.session import build_session
from feedmill.sources import lines
from feedmill.sources.feeds import Feed, file_feed, replay
from feedmill.sources.synthetic import Population
from feedmill.sources.tables import SCHEMAS, read_with_schema
from feedmill.storage import scratch_scope

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    filters.copy_tweets,
    filters.follow_actor,
    filters.uppercase_tweets,
    filters.follow_in_parallel,
    filters.follow_by_key,
    filters.follow_evenly,
    filters.follow_in_stages,
    filters.route_to_watchlists,
    batch_counts.count_locations,
    batch_counts.count_hashtags,
    batch_counts.map_locations,
    batch_counts.map_locations_per_partition,
    batch_counts.count_deliveries,
    branches.run_branches,
    ingestion.ingest_lines,
    ingestion.drop_redeliveries,
    ingestion.archive_tweets,
    merged_report.report_merged_feeds,
    live_state.keep_location_totals,
    live_state.count_by_home,
    live_state.count_hashtag_windows,
    live_state.find_late_tweets,
    live_state.keep_sessions,
    stores.correct_replayed_batches,
    stores.keep_hashtag_totals,
    stores.look_up_past_totals,
    stores.update_roster,
    trends.rank_hourly_trends,
    trends.keep_trend_scores,
    trends.publish_trend_changes,
    quality.quarantine_tweets,
    quality.type_tweets,
    quality.find_lost_tweets,
    batch_reports.rebatch_by_arrival,
    batch_reports.count_across_sources,
    batch_reports.rank_batch_locations,
    batch_reports.accumulate_locations,
    diagnostics.follow_with_taps,
    diagnostics.watch_feed,
    diagnostics.count_with_taps,
    diagnostics.export_location_totals,
    diagnostics.profile_partitions,
    tallies.trim_reports,
    tallies.read_reported_count,
    tallies.merge_reports,
    actors.rank_actors,
    actors.measure_activity,
    actors.profile_interests,
    actors.measure_drift,
    actors.match_actors,
    places.rank_words,
    places.rank_daily_hashtags,
    places.trace_hashtags,
    network.relate_hashtags,
    network.group_hashtags,
    network.rank_hashtags,
    network.score_hubs,
    estimates.estimate_reach,
    estimates.estimate_active_actors,
    estimates.find_heavy_hashtags,
    estimates.estimate_subject_counts,
    estimates.estimate_delays,
    estimates.preview_locations,
    learning.predict_subjects,
    learning.predict_locations,
    learning.cluster_actors,
    learning.recommend_subjects,
    learning.forecast_volumes,
    learning.model_topics,
    lines.read_sentences,
    drafts.compose_texts,
    drafts.date_drafts,
    drafts.number_drafts,
    drafts.resolve_indexes,
    drafts.assemble_tweets,
    generation.draw_weights,
    generation.choose_actors_and_subjects,
    generation.choose_sentences,
    generation.write_synthetic_feed,
    generation.emit_synthetic_feed,
    user_code.keep_short_placed_tweets,
    user_code.split_words,
    user_code.find_longest_runs,
    user_code.find_runs_per_partition,
    user_code.tag_subjects,
    user_folds.pack_texts,
    user_folds.count_reached_watchlists,
    user_folds.follow_batch_leaders,
)

# Source table for jobs that read a feed other than tweets.
FEED_TABLE_BY_JOB: dict[Job, str] = {ingestion.ingest_lines: "feed_lines"}

# Replay sort column for jobs that need time-ordered input. Other jobs sort by the first column.
REPLAY_ORDER_BY_JOB: dict[Job, str] = {trends.publish_trend_changes: "received_at"}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    is_required = parameter.default is parameter.empty
    if param_type is SparkSession:
        return
    if param_type is Feed and parameter.name == "lines":
        subparser.add_argument(
            flag, required=True, help="Parquet file or folder of JSON lines"
        )
    elif param_type is Feed:
        subparser.add_argument(
            "--input", required=True, help="Parquet file or folder to stream"
        )
        limit_group = subparser.add_mutually_exclusive_group()
        limit_group.add_argument(
            "--files-per-delivery", type=int, help="default: all that are waiting"
        )
        limit_group.add_argument(
            "--bytes-per-delivery", type=int, help="the same limit, by size"
        )
        mode_group = subparser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )
        mode_group.add_argument(
            "--replay", help="play the input back in order, from a copy kept here"
        )
    elif param_type is Population:
        subparser.add_argument(
            flag, required=True, help="folder of tables to draw tweets from"
        )
    elif parameter.name in SCHEMAS:
        subparser.add_argument(
            flag, required=is_required, help=f"Parquet: {SCHEMAS[parameter.name]}"
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag,
            type={int: int, float: float, datetime: datetime.fromisoformat}.get(
                param_type, str
            ),
            nargs="+" if param_type == Sequence[str] else None,
            required=is_required,
            default=parameter.default,
            help=None if is_required else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        subparser.set_defaults(job=job)
    return parser


def _build_feed(
    spark: SparkSession, path: str, table: str, args: argparse.Namespace
) -> Feed:
    max_bytes = args.bytes_per_delivery
    if args.replay:
        source_df = read_with_schema(spark, path, table)
        order_col = REPLAY_ORDER_BY_JOB.get(args.job, source_df.columns[0])
        return replay(
            source_df, f"{args.replay}/{table}", order_col, bytes_per_delivery=max_bytes
        )
    trigger_options = {
        "files_per_delivery": args.files_per_delivery,
        "every": args.every,
    }
    return file_feed(
        spark, path, table, bytes_per_delivery=max_bytes, **trigger_options
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
):
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is Feed and parameter.name == "lines":
        return _build_feed(spark, args.lines, "feed_lines", args)
    if parameter.annotation is Feed:
        return _build_feed(
            spark, args.input, FEED_TABLE_BY_JOB.get(args.job, "tweets"), args
        )
    value = getattr(args, parameter.name)
    if parameter.annotation is Population:
        return Population.read(spark, value)
    if parameter.name in SCHEMAS and value is not None:
        return read_with_schema(spark, value, parameter.name)
    return value


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"feedmill {args.job.__name__}")
    parameters = inspect.signature(args.job).parameters.values()
    with scratch_scope():
        result_df = args.job(
            *(_resolve_argument(spark, parameter, args) for parameter in parameters)
        )
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=60)
