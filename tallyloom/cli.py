"""Command-line interface. Job failures propagate as exceptions, so the process exits with a non-zero status."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.corpus import jobs as corpus_jobs
from tallyloom.corpus.index import find_phrase
from tallyloom.corpus.search import phrase_search, ranked_file_search
from tallyloom.friends import jobs as friend_jobs
from tallyloom.friends.lists import parse_adjacency
from tallyloom.friends.stores import FriendListStore, RecommendationStore
from tallyloom.plans import corpus, friends, steps, streams, weather
from tallyloom.session import get_session
from tallyloom.sources.filesystem import validate_output_path
from tallyloom.sources.folder_table import TARGET_FILE_BYTES
from tallyloom.sources.line_loader import TABLE_OF_KIND, load_text_files
from tallyloom.sources.results import write_result
from tallyloom.sources.tables import read_rows, stream_rows
from tallyloom.sources.text_files import read_lines
from tallyloom.streaming.friends import RunningRecommendations
from tallyloom.streaming.readings import (
    CityDailySummary,
    HeatAlerts,
    ReadingsIngest,
    ReadingsJob,
    RunningHottestDays,
)
from tallyloom.streaming.sessions import FeedSessions
from tallyloom.streaming.words import RunningWordCount, WindowTopWords
from tallyloom.weather import jobs as weather_jobs
from tallyloom.weather.cities import read_dictionary
from tallyloom.weather.peaks import monthly_first_days, monthly_hottest_days
from tallyloom.weather.readings import valid_readings
from tallyloom.weather.stores import (
    CorrectionStore,
    DailyPeakStore,
    YearStore,
    write_by_year,
)

QUERIES = {
    name: query
    for module in (corpus, weather, friends, streams, steps)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
MONTHLY_DAYS = {
    "monthly-first-days": monthly_first_days,
    "monthly-hottest-days": monthly_hottest_days,
}
READING_STORES = {
    "years": YearStore,
    "daily-peaks": DailyPeakStore,
    "corrections": CorrectionStore,
}
FRIEND_STORES = {"lists": FriendListStore, "recommendations": RecommendationStore}
STREAM_JOBS = {
    "word-count": RunningWordCount,
    "top-words": WindowTopWords,
    "recommendations": RunningRecommendations,
    "feed-sessions": FeedSessions,
    "ingest": ReadingsIngest,
    "hottest-days": RunningHottestDays,
    "daily-summary": CityDailySummary,
    "heat-alerts": HeatAlerts,
}

_ON_INVALID_HELP = (
    "what to do about a faulty line that the job does not itself report (default fail)"
)
_PATH_HELP = {
    "input": "a text file, folder or glob, compressed or not",
    "dictionary": "the text file of 'code name' lines",
    "earlier": "a published word count",
    "output": "the folder to write",
    "tables": "the folder of input tables",
    "batch": "Parquet files of raw lines",
    "index": "a stored index",
    "phrases": "Parquet files of searches, with phrase_id and phrase",
    "table": "the folder of raw lines to add to",
    "years": "a store of readings by year",
    "verdicts": "the folder for the verdict on every file",
    "arrivals": "the folder in which Parquet files arrive",
    "store": "the folder that keeps the result between runs",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    options.run(get_session(f"tallyloom {options.command}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyloom", description="Spark jobs for text, readings and friend lists."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        path_args: str,
        choices=None,
        summary: str | None = None,
    ) -> ArgumentParser:
        summary = summary or handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=list(choices), metavar="name", help=", ".join(choices)
            )
        for path_arg in path_args.split():
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        if "dictionary" in path_args:
            subparser.add_argument(
                "--on-invalid",
                choices=["fail", "drop"],
                default="fail",
                help=_ON_INVALID_HELP,
            )
        if "store" in path_args:
            subparser.add_argument(
                "--export", help="a folder to replace by the result, as plain Parquet"
            )
        return subparser

    add_command("load-files", _load_files, "input table", TABLE_OF_KIND)
    add_command("word-count", _word_count, "input output")
    add_command("merge-word-count", _merge_word_count, "earlier input output")
    add_command("build-index", _build_index, "batch output")
    add_command("find-phrase", _find_phrase, "index output").add_argument(
        "words", nargs="+"
    )
    add_command("search-phrases", _search_phrases, "index phrases output")
    add_command("rank-files", _rank_files, "batch phrases output")
    add_command("profile-files", _profile_files, "input output")
    for name, select_days in MONTHLY_DAYS.items():
        monthly_parser = add_command(
            name, _monthly_days, "input dictionary output", summary=select_days.__doc__
        )
        monthly_parser.add_argument(
            "--days", type=int, default=2, help="days per month (default 2)"
        )
    add_command("write-by-year", _write_by_year, "input dictionary output")
    add_command("sort-readings", _sort_readings, "input dictionary output")
    add_command("quarantine", _quarantine, "batch dictionary output")
    add_command("gate-files", _gate_files, "batch dictionary output verdicts")
    add_command(
        "merge-readings", _merge_readings, "batch dictionary store", READING_STORES
    )
    compact_parser = add_command("compact-readings", _compact_readings, "years")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="file size (default 128 MiB)",
    )
    recommend_parser = add_command(
        "friend-recommendations", _friend_recommendations, "input output"
    )
    recommend_parser.add_argument(
        "--max-list-length", type=int, help="let longer lists suggest nobody"
    )
    add_command("repair-lists", _repair_lists, "input output")
    add_command("load-friends", _load_friends, "input store", FRIEND_STORES)
    add_command("merge-friends", _merge_friends, "batch store", FRIEND_STORES)
    stream_parser = add_command("stream", _stream, "arrivals store", STREAM_JOBS)
    stream_parser.add_argument(
        "--dictionary", help=f"{_PATH_HELP['dictionary']}, for jobs that look up cities"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with batches at an interval such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--compact",
        action="store_true",
        help="first merge the small files of earlier runs",
    )
    add_command("query", _query, "tables output", QUERIES)
    return parser


def _load_files(spark: SparkSession, options: Namespace) -> None:
    """Load text files into a table of raw lines with stable ids; reloading a file is a no-op."""
    load_text_files(spark, options.input, options.table, options.name)


def _word_count(spark: SparkSession, options: Namespace) -> None:
    """Count the words in text files and write sorted text output to a new path."""
    corpus_jobs.publish_word_count(spark, options.input, options.output)


def _merge_word_count(spark: SparkSession, options: Namespace) -> None:
    """Merge new text into a published word count and write the result to a new path."""
    corpus_jobs.publish_merged_count(
        read_lines(spark, options.input), options.earlier, options.output
    )


def _build_index(spark: SparkSession, options: Namespace) -> None:
    """Build and write an inverted index of word positions per file."""
    validate_output_path(spark, options.output, options.batch)
    corpus_jobs.publish_index(
        read_rows(spark, options.batch, "text_lines"), options.output
    )


def _find_phrase(spark: SparkSession, options: Namespace) -> None:
    """Search an index for an exact phrase and write the matches to a new path as Parquet."""
    matches = find_phrase(spark.read.parquet(options.index), options.words)
    write_result(matches, options.output, "errorifexists")


def _search_phrases(spark: SparkSession, options: Namespace) -> None:
    """Search an index for every phrase in a table and write the matches to a new path as Parquet."""
    matches = phrase_search(
        spark.read.parquet(options.index),
        read_rows(spark, options.phrases, "search_phrases"),
    )
    write_result(matches, options.output, "errorifexists")


def _rank_files(spark: SparkSession, options: Namespace) -> None:
    """Write the ten most relevant files for each search query to a new path as Parquet."""
    lines = read_rows(spark, options.batch, "text_lines")
    phrases = read_rows(spark, options.phrases, "search_phrases")
    write_result(ranked_file_search(lines, phrases), options.output, "errorifexists")


def _profile_files(spark: SparkSession, options: Namespace) -> None:
    """Report the size and line count of each input split of the text files."""
    corpus_jobs.publish_profile(spark, options.input, options.output)


def _monthly_days(spark: SparkSession, options: Namespace) -> None:
    select_days = MONTHLY_DAYS[options.command]
    weather_jobs.publish_monthly_days(
        spark,
        options.input,
        options.dictionary,
        options.output,
        select_days,
        options.days,
        options.on_invalid,
    )


def _write_by_year(spark: SparkSession, options: Namespace) -> None:
    """Write parsed readings partitioned by year."""
    write_by_year(_read_readings(spark, options), options.output)


def _sort_readings(spark: SparkSession, options: Namespace) -> None:
    """Write parsed readings globally sorted by date, then by descending temperature."""
    weather_jobs.publish_sorted(_read_readings(spark, options), options.output)


def _read_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    validate_output_path(spark, options.output, options.input, options.dictionary)
    return weather_jobs.read_readings(
        spark, options.input, options.dictionary, options.on_invalid
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write each invalid reading line with its rejection reason."""
    validate_output_path(spark, options.output, options.batch, options.dictionary)
    weather_jobs.publish_quarantine(
        *_read_lines_and_cities(spark, options), options.output
    )


def _gate_files(spark: SparkSession, options: Namespace) -> None:
    """Write the readings from files with no fatal errors, and the validation result for every file."""
    validate_output_path(spark, options.output, options.batch, options.dictionary)
    validate_output_path(
        spark, options.verdicts, options.batch, options.dictionary, options.output
    )
    validation_results = weather_jobs.publish_passed_files(
        *_read_lines_and_cities(spark, options), options.output
    )
    write_result(validation_results, options.verdicts)


def _merge_readings(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of reading lines into a store; the merge is idempotent."""
    readings = valid_readings(
        *_read_lines_and_cities(spark, options), options.on_invalid
    )
    store = READING_STORES[options.name](spark, options.store)
    store.merge(readings)
    _export(store.read(), options, options.batch, options.dictionary)


def _compact_readings(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files in a readings store and print the superseded folders."""
    table = YearStore(spark, options.years).table
    table.compact(options.target_bytes)
    for folder in table.superseded_folders():
        print(folder)


def _read_lines_and_cities(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    cities = read_dictionary(spark, options.dictionary, options.on_invalid)
    return read_rows(spark, options.batch, "reading_lines"), cities


def _friend_recommendations(spark: SparkSession, options: Namespace) -> None:
    """Count mutual friends for all pairs who are not already friends and write sorted text output."""
    friend_jobs.publish_recommendations(
        spark, options.input, options.output, options.max_list_length
    )


def _repair_lists(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate friend lists and make them symmetric."""
    validate_output_path(spark, options.output, options.input)
    friend_jobs.publish_repaired_lists(
        friend_jobs.read_adjacency(spark, options.input), options.output
    )


def _load_friends(spark: SparkSession, options: Namespace) -> None:
    """Initialize a store from a full snapshot of friend lists."""
    store = FRIEND_STORES[options.name](spark, options.store)
    store.load(friend_jobs.read_adjacency(spark, options.input))
    _export(store.read(), options, options.input)


def _merge_friends(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of friend list updates into a store; the merge is idempotent."""
    updates = parse_adjacency(read_rows(spark, options.batch, "friend_updates"))
    store = FRIEND_STORES[options.name](spark, options.store)
    store.merge(updates)
    _export(store.read(), options, options.batch)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a store as files arrive; restarting resumes the previous run."""
    job_class = STREAM_JOBS[options.name]
    if not issubclass(job_class, ReadingsJob):
        job = job_class(spark, options.store)
    elif options.dictionary:
        job = job_class(
            spark, options.store, read_dictionary(spark, options.dictionary, "drop")
        )
    else:
        raise SystemExit(f"The {options.name} stream needs --dictionary")
    if options.compact:
        job.compact()
    input_stream = stream_rows(
        spark, options.arrivals, job.reads, options.files_per_batch
    )
    job.start(input_stream, options.every).awaitTermination()
    _export(job.result(), options, options.arrivals)


def _export(result: DataFrame, options: Namespace, *input_paths: str) -> None:
    if options.export:
        validate_output_path(
            result.sparkSession, options.export, options.store, *input_paths
        )
        write_result(result, options.export)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on the input tables and write the result to a new path as Parquet."""
    write_result(
        QUERIES[options.name](spark, options.tables), options.output, "errorifexists"
    )
