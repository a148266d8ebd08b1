"""End-to-end CLI job tests covering output, overwrite behavior and input validation.

All input lines, including the invalid ones, are synthetic.
"""

import random
import subprocess
import sys
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyloom import cli
from tallyloom.corpus.index import find_phrase
from tallyloom.corpus.jobs import publish_index
from tallyloom.friends.stores import RecommendationStore
from tallyloom.plans import corpus, corpus_sql, inputs
from tests.support import (
    get_query_plan,
    read_output_lines,
    collect_sorted_rows,
    fetch_sql_rows,
    write_files,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def read_rows_per_file(directory: Path) -> list[list[dict]]:
    """Return the rows of each Parquet file under a directory, ordered by file path."""
    return [
        pq.ParquetFile(part_file).read().to_pylist()
        for part_file in sorted(directory.rglob("part-*"))
    ]


def read_sorted_column(directory: Path, column: str) -> list:
    return sorted(pq.read_table(directory)[column].to_pylist())


@pytest.fixture
def weather_paths(tmp_path):
    """Write sample weather inputs and return the readings, city dictionary and output paths."""
    lines = [
        "2020-10-3 1:00\t1\t7",
        "2020-9-10\t2\t30",
        "2020-9-9\t1\t-4",
        "2020-9-1\t1\t-9",
        "# note",
    ]
    write_files(
        tmp_path,
        {"in/readings.txt": "\n".join(lines), "cities.txt": "1 Alder\n2 Émile"},
    )
    return tmp_path / "in", tmp_path / "cities.txt", tmp_path / "out"


@pytest.fixture
def many_readings(weather_paths):
    randint = random.Random(1).randint
    lines = [
        f"{randint(2018, 2020)}-{randint(1, 12)}-{randint(1, 3)}\t1\t{randint(-12, 12)}"
        for _ in range(900)
    ]
    write_files(weather_paths[0], {"readings.txt": "\n".join(lines)})
    return weather_paths


def test_word_count_is_sorted_in_byte_order_across_files(tmp_path):
    words = [f"w{n % 300}" for n in range(1000)] + [
        "Z",
        "é",
        "\ufffd",
        "🌦",
        '"q"',
        "w1\x01",
    ]
    write_files(tmp_path, {"in/text.txt": " ".join(words)})
    run("word-count", tmp_path / "in", tmp_path / "out")
    counts = Counter(words)
    assert read_output_lines(tmp_path / "out") == [
        f"{w}\t{counts[w]}" for w in sorted(counts, key=str.encode)
    ]
    assert len(list((tmp_path / "out").glob("part-*"))) > 1


def test_word_count_does_not_overwrite_existing_output(tmp_path):
    write_files(tmp_path, {"text.txt": "a", "out/precious": "keep"})
    with pytest.raises(FileExistsError):
        run("word-count", tmp_path / "text.txt", tmp_path / "out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["precious"]


def test_merge_word_count_requires_only_previous_counts_and_new_text(tmp_path):
    write_files(tmp_path, {"earlier/part-0": '"a\t2\nnull\t1\n', "new.txt": "null b\\"})
    run(
        "merge-word-count",
        tmp_path / "earlier",
        tmp_path / "new.txt",
        tmp_path / "merged",
    )
    assert read_output_lines(tmp_path / "merged") == ['"a\t2', "b\\\t1", "null\t2"]


def test_monthly_jobs_write_in_date_order_and_overwrite_previous_output(weather_paths):
    output_dir = weather_paths[2]
    run("monthly-hottest-days", *weather_paths)
    assert read_output_lines(output_dir) == [
        "2020-9-9@Alder\t-4",
        "2020-9-10@Émile\t30",
        "2020-10-3@Alder\t7",
    ]
    run("monthly-first-days", *weather_paths, "--days", 1)
    assert read_output_lines(output_dir) == ["2020-9-1@Alder\t-9", "2020-10-3@Alder\t7"]


def test_rejected_input_preserves_previous_output(weather_paths):
    readings_dir, _, output_dir = weather_paths
    write_files(output_dir, {"part-0": "earlier\n"})
    write_files(readings_dir, {"more.txt": "2021-1-1\t9\t5"})
    with pytest.raises(PySparkException, match="No dictionary entry"):
        run("monthly-first-days", *weather_paths)
    assert read_output_lines(output_dir) == ["earlier"]
    run("monthly-first-days", *weather_paths, "--on-invalid", "drop")
    assert len(read_output_lines(output_dir)) == 3


@pytest.mark.parametrize("command", ["friend-recommendations", "repair-lists"])
@pytest.mark.parametrize(
    ("given", "output"),
    [("in", "in"), ("in/*.txt", "in"), ("in", "in/out"), ("i*", "in")],
)
def test_job_rejects_overlapping_input_and_output_paths(
    tmp_path, command, given, output
):
    write_files(tmp_path, {"in/lists.txt": "a b c"})
    with pytest.raises(ValueError, match="overlaps"):
        run(command, tmp_path / given, tmp_path / output)
    assert (tmp_path / "in/lists.txt").exists()


@pytest.mark.parametrize("command", ["monthly-first-days", "write-by-year"])
@pytest.mark.parametrize("name", ["thesis.txt", ".profile"])
def test_job_does_not_overwrite_unrelated_files(weather_paths, command, name):
    write_files(weather_paths[2], {name: "keep"})
    with pytest.raises(FileExistsError, match=name):
        run(command, *weather_paths)
    assert (weather_paths[2] / name).exists()


def test_recommendations_are_sorted_by_concatenated_key(tmp_path):
    write_files(
        tmp_path,
        {"lists.txt": "x c-b a\ny c b-a\nz c! a\nz c! a", "out/part-9": "stale\n"},
    )
    run("friend-recommendations", tmp_path / "lists.txt", tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["c!-a\t2", "c-b-a\t1", "c-b-a\t1"]


def test_repair_lists_is_idempotent(tmp_path):
    write_files(tmp_path, {"lists.txt": "a c b b a\nloner\na d"})
    run("repair-lists", tmp_path / "lists.txt", tmp_path / "once")
    run("repair-lists", tmp_path / "once", tmp_path / "twice")
    for output in ("once", "twice"):
        assert sorted(read_output_lines(tmp_path / output)) == [
            "a b c d",
            "b a",
            "c a",
            "d a",
            "loner",
        ]


def test_write_by_year_writes_sorted_files_per_year_partition(many_readings):
    run("write-by-year", *many_readings)
    output_dir = many_readings[2]
    assert sorted(path.name for path in output_dir.glob("year=*")) == [
        "year=2018",
        "year=2019",
        "year=2020",
    ]
    assert sum(map(len, read_rows_per_file(output_dir))) == 900
    for rows in read_rows_per_file(output_dir):
        assert rows == sorted(
            rows, key=lambda row: (row["month"], row["day"], -row["temperature"])
        )


def test_sort_readings_orders_and_numbers_rows_across_files(many_readings):
    run("sort-readings", *many_readings)
    rows_per_file = read_rows_per_file(many_readings[2])
    rows = [row for file_rows in rows_per_file for row in file_rows]
    assert len(rows_per_file) > 1
    assert [row["position"] for row in rows] == list(range(1, 901))
    assert rows == sorted(
        rows,
        key=lambda row: (row["year"], row["month"], row["day"], -row["temperature"]),
    )


def test_published_index_is_sorted_by_word(spark, awkward_tables, tmp_path):
    publish_index(inputs.text_lines(spark, awkward_tables), str(tmp_path))
    words = [
        row["word"] for file_rows in read_rows_per_file(tmp_path) for row in file_rows
    ]
    assert words and words == sorted(words, key=str.encode)


def test_find_phrase_matches_across_line_boundaries_in_stored_index(spark, tmp_path):
    lines = [
        (2, "plays", "a", None, "be to be to"),
        (1, "plays", "a", None, "not to"),
        (3, "plays", "b", None, "be"),
    ]
    write_rows(tmp_path / "lines.parquet", "text_lines", lines)
    run("build-index", tmp_path / "lines.parquet", tmp_path / "index")
    run("find-phrase", tmp_path / "index", tmp_path / "found", "to", "be", "to")
    assert read_sorted_column(tmp_path / "found", "position") == [2, 4]
    assert "EqualTo(word,be)" in get_query_plan(
        find_phrase(spark.read.parquet(str(tmp_path / "index")), ["be"])
    )


def test_quality_gate_rejects_entire_file_with_fatal_line(weather_paths, tmp_path):
    lines = [
        (1, "north", "day1", None, "2024-1-1\t1\t5"),
        (2, "north", "day1", None, "# a comment is dropped, but harmless"),
        (3, "south", "day1", None, "2024-1-1\t2\t6"),
        (4, "south", "day1", None, "2024-1-1\t2\twarm"),
    ]
    batch_path = tmp_path / "batch.parquet"
    dictionary_path = weather_paths[1]
    write_rows(batch_path, "reading_lines", lines)
    run(
        "gate-files",
        batch_path,
        dictionary_path,
        tmp_path / "passed",
        tmp_path / "verdicts",
    )
    run("quarantine", batch_path, dictionary_path, tmp_path / "quarantine")
    validation_results = pq.read_table(tmp_path / "verdicts").to_pylist()
    assert {row["feed"]: row["passed"] for row in validation_results} == {
        "north": True,
        "south": False,
    }
    assert read_sorted_column(tmp_path / "passed", "line_id") == [1]
    assert read_sorted_column(tmp_path / "quarantine", "line_id") == [2, 4]


def test_folder_profile_counts_all_bytes_and_lines(spark, tables):
    profile = corpus.profile_files(spark, tables).collect()
    sizes = [(row.folder, row.total_bytes, row.n_lines) for row in profile]
    assert sorted(sizes) == sorted(fetch_sql_rows(tables, corpus_sql.FOLDER_SIZES))
    assert all(1 <= row.n_files <= row.n_splits <= row.n_lines for row in profile)


def test_profile_files_writes_input_split_metadata(tmp_path):
    write_files(tmp_path, {"in/a.txt": "one\ntwo\n"})
    run("profile-files", tmp_path / "in", tmp_path / "out")
    [split] = pq.read_table(tmp_path / "out").drop_columns("file_path").to_pylist()
    assert split == {
        "file_name": "a.txt",
        "file_size": 8,
        "split_start": 0,
        "split_length": 8,
        "n_lines": 2,
    }


def test_reading_batches_are_ingested_by_merge_and_streaming_jobs(
    weather_paths, tmp_path
):
    batch_dir = tmp_path / "batch"
    dictionary_path = weather_paths[1]
    write_rows(
        batch_dir / "0.parquet",
        "reading_lines",
        [(1, "north", "day1", None, "2024-7-1\t1\t36")],
    )
    run(
        "merge-readings",
        "corrections",
        batch_dir,
        dictionary_path,
        tmp_path / "store",
        "--export",
        tmp_path / "now",
    )
    options = ["--dictionary", dictionary_path, "--export", tmp_path / "alerts"]
    run("stream", "heat-alerts", batch_dir, tmp_path / "stream", *options)
    assert read_sorted_column(tmp_path / "now", "temperature") == [36]
    assert read_sorted_column(tmp_path / "alerts", "location") == ["Alder"]


def test_friend_updates_are_merged_into_store(spark, tmp_path):
    write_files(tmp_path, {"lists.txt": "a b c"})
    write_rows(
        tmp_path / "batch.parquet",
        "friend_updates",
        [(1, datetime(2025, 1, 1), "a b d")],
    )
    run("load-friends", "recommendations", tmp_path / "lists.txt", tmp_path / "store")
    run(
        "merge-friends",
        "recommendations",
        tmp_path / "batch.parquet",
        tmp_path / "store",
    )
    assert collect_sorted_rows(
        RecommendationStore(spark, str(tmp_path / "store")).read()
    ) == [("d", "b", 1)]


def test_predefined_query_writes_parquet(awkward_tables, tmp_path):
    run("query", "top_words_per_folder", awkward_tables, tmp_path / "out")
    expected = fetch_sql_rows(awkward_tables, corpus_sql.TOP_WORDS_PER_FOLDER)
    assert pq.read_table(tmp_path / "out").num_rows == len(expected)


def test_failed_job_exits_with_nonzero_status(tmp_path):
    command = [
        sys.executable,
        "-m",
        "tallyloom",
        "word-count",
        tmp_path / "missing",
        tmp_path / "out",
    ]
    result = subprocess.run(
        command, cwd=Path(cli.__file__).parents[1], capture_output=True, timeout=300
    )
    assert result.returncode != 0
    assert b"PATH_NOT_FOUND" in result.stderr
    assert not (tmp_path / "out").exists()
