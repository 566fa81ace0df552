"""Command-line interface: `python -m shelfcast <job> --input <folder> --output <folder>`.

A job prints its report as JSON. Spark settings come from `spark-submit` or `spark-defaults.conf`.
"""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SHOP
from shelfcast.jobs import deliveries, encodings, exports, features, neighbours
from shelfcast.jobs.evaluation import score_submissions
from shelfcast.jobs.extra_features import ExtraFeatures
from shelfcast.jobs.result import collected_reports, collect_summaries
from shelfcast.jobs.samples import STAGES, SampleJob
from shelfcast.jobs.scoring import LinearForecaster
from shelfcast.jobs.stacking import (
    DEFAULT_MEMBERS,
    MEMBERS,
    StackingJob,
    first_level_learners,
)
from shelfcast.operators.lags import LAGGABLE_COLUMNS
from shelfcast.operators.merge import Ledger
from shelfcast.plans import all_queries
from shelfcast.settings import DEFAULT_SHOP, SAMPLE_SCORING_MONTH, TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.sources.shop_files import read_shop_totals
from shelfcast.storage.table import IdempotencyKey, Table
from shelfcast.streaming import quality, totals
from shelfcast.streaming.exports import export_folder_job
from shelfcast.streaming.runner import (
    StreamJob,
    export_stream,
    pairs_stream,
    sales_stream,
)
from shelfcast.streaming.scoring import scoring_job

Command = Callable[[RetailTables, Namespace], dict]

STREAMS = ["totals", "panel", "neighbours", "enrich", "monitor", "exports", "scoring"]

# Maps each input table to the CLI option that overrides its path.
TABLE_OPTIONS = {
    "daily_sales": "--sales",
    "forecast_pairs": "--pairs",
    "item_catalog": "--items",
    "shops": "--shops",
    "item_categories": "--categories",
    "sales_csv_lines": "--export-lines",
}


def _strip_trailing_slash(path: str) -> str:
    return path.rstrip("/")


def _build_timeline(args: Namespace) -> Timeline:
    return Timeline(args.target_month, args.first_training_month)


def _store(df: DataFrame, table_path: str) -> Table:
    table = Table(df.sparkSession, table_path, df.schema.toNullable().toDDL())
    table.replace(df)
    return table


def _run_stack(tables: RetailTables, args: Namespace) -> dict:
    """Train and stack the models, and write the submissions."""
    learners = first_level_learners(args.members)
    extra_features = ExtraFeatures(args.encodings, tuple(args.lag_columns))
    job = StackingJob(
        tables, args.output, _build_timeline(args), learners, extra_features
    )
    return job.run(args.resume).report


def _run_score(tables: RetailTables, args: Namespace) -> dict:
    """Validate a submission, and score it against its month's sales, overall and by shop."""
    scores_df = score_submissions(tables, {args.month: args.submission})
    table = _store(scores_df, f"{args.output}/scores")
    return {
        **collect_summaries(overall=table.read().filter(F.isnull(SHOP))),
        "folders": table.folders(),
    }


def _run_features(tables: RetailTables, args: Namespace) -> dict:
    """Write the zero-filled feature table."""
    return features.write_features(tables, args.output, _build_timeline(args)).report


def _samples(tables: RetailTables, args: Namespace) -> dict:
    """Write the cleaned samples, the priced samples and one shop's extract."""
    job = SampleJob(tables, args.output, args.shop, args.scoring_month)
    return job.run(args.until, args.resume).report


def _run_split_by_shop(tables: RetailTables, args: Namespace) -> dict:
    """Write the monthly totals as CSV, partitioned by shop."""
    return {"folders": neighbours.split_by_shop(tables, args.output).folders()}


def _run_neighbours(tables: RetailTables, args: Namespace) -> dict:
    """Backtest the neighbour forecast, and write its submission."""
    history_df = (
        read_shop_totals(tables.spark, args.shop_files) if args.shop_files else None
    )
    return neighbours.run_neighbour_forecast(
        tables, args.output, _build_timeline(args), args.suffix, history_df
    ).report


def _run_neighbour_chain(tables: RetailTables, args: Namespace) -> dict:
    """Partition by shop, backtest and forecast from those files, and write a per-shop summary."""
    shop_summary_df, report = neighbours.run_neighbour_chain(
        tables, args.output, _build_timeline(args)
    )
    return {
        **report,
        "folders": _store(shop_summary_df, f"{args.output}/shop_accounts").folders(),
    }


def _run_pooled(tables: RetailTables, args: Namespace) -> dict:
    """Write the neighbour submission, falling back on an item's sales in other shops."""
    return neighbours.run_pooled_forecast(
        tables, args.output, _build_timeline(args), args.suffix, args.median
    ).report


def _run_encode(tables: RetailTables, args: Namespace) -> dict:
    """Fit and store the mean encodings, and write the encoded training rows."""
    return encodings.encode_training_rows(tables, args.output).report


def _run_deliver(tables: RetailTables, args: Namespace) -> dict:
    """Merge the input sales into the stored totals as one batch, and refresh the features."""
    store = deliveries.totals_store(tables.spark, args.output)
    was_merged = deliveries.merge_sales(
        store, tables.sales, IdempotencyKey(args.delivery)
    )
    refresh_result = deliveries.refresh_features(
        tables, args.output, _build_timeline(args), args.rebuild
    )
    return {"merged": was_merged, **refresh_result.report}


def _run_backlog(tables: RetailTables, args: Namespace) -> dict:
    """Load the till exports, and merge them into the monthly prices and units."""
    store = exports.merge_backlog(tables.sales, tables.export_lines, args.output)
    return {"folders": store.folders()}


def _run_fit_linear(tables: RetailTables, args: Namespace) -> dict:
    """Fit and save the linear forecaster that the scoring stream uses."""
    forecaster = LinearForecaster.fit(tables, _build_timeline(args))
    forecaster.save(args.output)
    return {"coefficients": forecaster.coefficients}


def _build_stream_job(tables: RetailTables, args: Namespace) -> StreamJob:
    spark = tables.spark
    output_dir = args.output
    timeline = _build_timeline(args)
    source_args = spark, args.input, args.files_per_batch
    match args.name:
        case "totals":
            return totals.monthly_totals_job(sales_stream(*source_args), output_dir)
        case "panel":
            return totals.panel_job(sales_stream(*source_args), output_dir)
        case "neighbours":
            sales = sales_stream(*source_args)
            return totals.neighbour_forecast_job(
                sales, tables.pairs, output_dir, timeline
            )
        case "enrich":
            return quality.enrichment_job(
                sales_stream(*source_args), tables, output_dir
            )
        case "monitor":
            return quality.feed_monitor_job(sales_stream(*source_args), output_dir)
        case "exports":
            return export_folder_job(export_stream(*source_args), output_dir)
        case _:
            forecaster = LinearForecaster.load(spark, output_dir, timeline)
            return scoring_job(
                pairs_stream(*source_args), forecaster, tables.items, output_dir
            )


def _run_stream(tables: RetailTables, args: Namespace) -> dict:
    """Run a streaming job on the available data or, with a trigger interval, until stopped."""
    job = _build_stream_job(tables, args)
    job.start(args.interval).awaitTermination()
    if not isinstance(job.result, Ledger):
        return {"folders": job.result.folders()}
    if args.compact:
        return {"folders": job.result.compact().folders()}
    return {"folders_of_changes": job.result.table.folders()}


def _run_query(tables: RetailTables, args: Namespace) -> dict:
    """Run a named query with its default parameters, and write the result as Parquet."""
    with collected_reports() as reports:
        result_df = all_queries()[args.name](tables.spark, args.input)
    return {
        "folders": _store(result_df, f"{args.output}/{args.name}").folders(),
        **reports,
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast", description="Sales analytics and demand forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str,
        command: Command,
        with_timeline: bool = False,
        with_paths: bool = True,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input",
            required=not with_paths,
            type=_strip_trailing_slash,
            help="folder of input tables",
        )
        for table, option in TABLE_OPTIONS.items() if with_paths else ():
            subparser.add_argument(
                option,
                dest=table,
                type=_strip_trailing_slash,
                help="this table's file or folder",
            )
        subparser.add_argument(
            "--output",
            required=True,
            type=_strip_trailing_slash,
            help="folder for the outputs",
        )
        if with_timeline:
            subparser.add_argument(
                "--target-month", type=int, default=TIMELINE.target_month
            )
            subparser.add_argument(
                "--first-training-month",
                type=int,
                default=TIMELINE.first_training_month,
            )
        return subparser

    subparser = add_command("stack", _run_stack, with_timeline=True)
    subparser.add_argument(
        "--resume", action="store_true", help="reuse an up-to-date first level"
    )
    subparser.add_argument(
        "--members", nargs="+", choices=MEMBERS, default=DEFAULT_MEMBERS
    )
    subparser.add_argument(
        "--encodings", action="store_true", help="add mean encodings as features"
    )
    subparser.add_argument(
        "--lag-columns", nargs="+", choices=LAGGABLE_COLUMNS, default=()
    )

    subparser = add_command("score", _run_score)
    subparser.add_argument(
        "--submission", required=True, help="a CSV file, or a folder of its parts"
    )
    subparser.add_argument(
        "--month", type=int, required=True, help="the month that it forecasts"
    )

    add_command("features", _run_features, with_timeline=True)

    subparser = add_command("samples", _samples)
    subparser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    subparser.add_argument(
        "--shop", type=int, default=DEFAULT_SHOP, help="the shop to extract"
    )
    subparser.add_argument("--scoring-month", type=int, default=SAMPLE_SCORING_MONTH)
    subparser.add_argument("--resume", action="store_true", help="skip finished stages")

    add_command("split-by-shop", _run_split_by_shop)

    subparser = add_command("neighbours", _run_neighbours, with_timeline=True)
    subparser.add_argument(
        "--suffix", default="", help="added to the submission's name"
    )
    subparser.add_argument(
        "--shop-files", help="the output of split-by-shop, or a folder of <id>.csv"
    )

    add_command("neighbour-chain", _run_neighbour_chain, with_timeline=True)

    subparser = add_command("pooled", _run_pooled, with_timeline=True)
    subparser.add_argument(
        "--suffix", default="", help="added to the submission's name"
    )
    subparser.add_argument(
        "--median", action="store_true", help="fall back on the median, not the mean"
    )

    add_command("encode", _run_encode)

    subparser = add_command("deliver", _run_deliver, with_timeline=True)
    subparser.add_argument(
        "--delivery", required=True, help="a name by which repeats are recognised"
    )
    subparser.add_argument(
        "--rebuild", action="store_true", help="the pairs or the catalogue changed"
    )

    add_command("backlog", _run_backlog)
    add_command("fit-linear", _run_fit_linear, with_timeline=True)

    subparser = add_command("stream", _run_stream, with_timeline=True, with_paths=False)
    subparser.add_argument(
        "name", choices=STREAMS, help="for exports, the input is the watched folder"
    )
    subparser.add_argument(
        "--interval", help="how often to look for new files, such as '5 minutes'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--compact", action="store_true", help="combine the stored changes at the end"
    )

    subparser = add_command("query", _run_query, with_paths=False)
    subparser.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("shelfcast").getOrCreate()
    table_paths = {
        table: path for table in TABLE_OPTIONS if (path := getattr(args, table, None))
    }
    print(
        json.dumps(
            args.command(RetailTables(spark, args.input, table_paths), args), indent=2
        )
    )
