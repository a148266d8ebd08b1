"""Small test tables covering edge cases. All names, words and malformed lines are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tallyloom.sources.tables import SCHEMAS
from tests.support import write_rows

CITY_LINES = [
    *(
        "1 Old",
        "2 New Town",
        "3  Gap",
        "1 Alder",
        "4 Alder",
        "5 Birch  ",
        "05 Zero",
        "10 Émile",
        "9 Flat",
    ),
    *("7 Idle", " Nameless", "6", "8 ", "", None),
]

MALFORMED_READINGS = [
    *(
        None,
        "",
        "\t\t",
        "# comment",
        "date\tcity\ttemp",
        "2023/5/1\t1\t5",
        "-2023-5-1\t1\t5",
    ),
    *(
        "2023-5-1",
        "2023-5-1\t1",
        "2023-5-1\t1\t5.5",
        "2023-5-1\t1\t 5",
        "2023-5-1\t1\t5 ",
        "2023-5-1\t1\t٥",
    ),
    *(
        "2023-5-1\t1\t2147483648",
        "2023-5-1\t01\t5",
        "2023-5-1\t1 \t5",
        "2023-5-1\t6\t5",
        "2023-5-1\t1\t+",
    ),
    *(
        "10000-1-1\t1\t5",
        "2023-5-10000\t1\t5",
        "9999-12-32\t1\t5",
        "0-1-1\t1\t5",
        "2023 -5-1\t1\t5",
    ),
    "99999999999999999999-1-1\t1\t5",
    "2023-5-1\t1\t5\N{LINE SEPARATOR}",
]

EDGE_CASE_READINGS = [
    *(
        "2023-2-30\t1\t5",
        "2023-13-1\t2\t5",
        "2023-3-0\t3\t5",
        "21-6-1\t1\t5",
        "0-13-1\t4\t-0",
    ),
    "1582-10-10\t5\t1",
    *(
        "9999-12-31\t5\t+7",
        " 2023- 6- 1 noon\t\t05\t\t007\textra",
        "\t0002023-000006-0000002T\t10\t3\t",
    ),
    *(
        "2023-9999-9999\t5\t2",
        "2019-1-1\t5\t2147483647",
        "2019-1-2\t5\t-2147483648",
        "2023-0-0\t2\t1",
    ),
]

EDGE_CASE_TEXT = [
    *(
        None,
        "",
        " \t ",
        "null NULL \\N",
        '"quoted" back\\slash, Back\\slash',
        "... !!!",
    ),
    *("a\x0bb c\xa0d e\u3000f", "x\fy\tz", "École école école 🌦 \ufffd"),
    *("\ufeffmark \ufeff", "(To) to TO, to.", "w" * 5000),
]

EDGE_CASE_LISTS = [
    *(
        None,
        "",
        "   ",
        "loner",
        "a b b c",
        "a b b c",
        "a a b",
        "  a  d   e ",
        "x c-b a",
        "y c b-a",
    ),
    "self self",
    *(
        "tab\tname 🌦 \ufffd Z z",
        "\ufeffmark a",
        "isle1 isle2",
        "isle2 isle1",
        "q b b b",
    ),
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    friend_lists = _make_friend_lists(rng)
    text_rows = _make_text_lines(rng)
    languages = ["en", "EN", "de", None]
    _write(
        output_dir,
        city_lines=[(3 * index - 5, line) for index, line in enumerate(CITY_LINES)][
            ::-1
        ],
        reading_lines=_make_reading_lines(rng),
        text_lines=text_rows,
        search_phrases=list(
            enumerate(
                [
                    "w0",
                    "w0 w0",
                    " w0\tw1 ",
                    "w0 w1",
                    "W0",
                    "w58 w59 w0",
                    "w.",
                    *EDGE_CASE_TEXT,
                ]
            )
        ),
        friend_lines=[
            (index, "export", line) for index, line in enumerate(friend_lists)
        ],
        friend_updates=_make_friend_updates(rng, friend_lists),
        documents=[
            (i, row[4] and f"{row[4]}\r\n{row[4]}", languages[i % 4])
            for i, row in enumerate(text_rows)
        ],
    )


def write_empty_tables(output_dir: Path) -> None:
    _write(output_dir, **{name: [] for name in SCHEMAS})


def _write(output_dir: Path, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)


def _make_reading_lines(rng: random.Random) -> list[tuple]:
    readings = []
    for offset in range(0, 1090):
        day = date(2022, 1, 1) + timedelta(offset)
        for city_code in ("1", "2", "3", "4", "9", "10"):
            if rng.random() < (0.8 if day.month == 7 else 0.15):
                seasonal_mean = 22 - 14 * math.cos(2 * math.pi * offset / 365)
                temperature = (
                    20 if city_code == "9" else int(seasonal_mean + rng.gauss(0, 3))
                )
                temperature = (
                    rng.choice([-99, 500])
                    if city_code != "9" and rng.random() < 0.02
                    else temperature
                )
                delay = timedelta(hours=rng.choice([1, 12, 13, 95, 96, 9000]))
                arrived_at = datetime(day.year, day.month, day.day) + delay
                readings.append(
                    (
                        arrived_at,
                        f"{day.year}-{day.month}-{day.day} 12:00\t{city_code}\t{temperature}",
                    )
                )
    corrections = [
        (
            rng.choice([None, arrived_at, datetime(2024, 7, 1)]),
            line.rpartition("\t")[0] + "\t36",
        )
        for arrived_at, line in rng.sample(readings, 120)
        if "\t9\t" not in line
    ]
    rows = [
        (index, f"feed{index % 2}", f"file{index % 3}", arrived_at, line)
        for index, (arrived_at, line) in enumerate(readings + corrections)
    ]
    rows += [
        (-1 - index, "odd", f"file{index}", None, line)
        for index, line in enumerate(MALFORMED_READINGS)
    ]
    # These arrive 12 hours and one microsecond apart, across the start of daylight saving time.
    step = timedelta(hours=12, microseconds=1)
    rows += [
        (
            2**62 + index,
            "odd",
            "file3",
            datetime(2024, 3, 8, 2, 30) + index * step,
            line,
        )
        for index, line in enumerate(EDGE_CASE_READINGS)
    ]
    rows += rng.sample(rows, 100) + [rows[300]] * 700
    rng.shuffle(rows)
    return rows


def _make_text_lines(rng: random.Random) -> list[tuple]:
    vocabulary = [f"w{rank}" for rank in range(60)]
    weights = [1 / (rank + 1) for rank in range(60)]
    lines = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 12)))
        for _ in range(400)
    ]
    lines += EDGE_CASE_TEXT * 2 + [" ".join(vocabulary * 20)]
    rng.shuffle(lines)
    folders = ["notes", "notes", "007", "a/b c+d%20=é", "_hidden", ""]
    timestamps = [
        None,
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    timestamps += [
        datetime(2024, 9, 30, 23, 59),
        datetime(2024, 10, 1),
        datetime(2024, 10, 6, 23, 59),
    ]
    rows = [
        (
            index**5 - 99,
            rng.choice(folders),
            f"file{rng.randint(0, 2)}",
            rng.choice(timestamps),
            line,
        )
        for index, line in enumerate(lines)
    ]
    rows += [
        (2**63 - 1, "lost", "file0", None, None),
        (-(2**63), "blank", "file0", None, ""),
    ]
    rng.shuffle(rows)
    return rows


def _make_friend_lists(rng: random.Random) -> list[str | None]:
    people = [f"p{index}" for index in range(48)]
    friend_lists = []
    for index, person in enumerate(people):
        community = people[index // 8 * 8 :][:8]
        friends = rng.sample(community, rng.randint(0, 7)) + rng.choices(
            people, k=rng.randint(0, 1)
        )
        friend_lists.append(" ".join([person, *friends] + ["hub"] * (index % 3 == 0)))
    chain = ["p0", *(f"link{index}" for index in rng.sample(range(6), 6))]
    friend_lists += [f"{src} {dst}" for src, dst in zip(chain, chain[1:], strict=False)]
    return (
        friend_lists
        + [" ".join(["hub", *people[:30], "p1", "p1"]), "p5 p40 p41 p0"]
        + EDGE_CASE_LISTS
    )


def _make_friend_updates(
    rng: random.Random, friend_lists: list[str | None]
) -> list[tuple]:
    timestamps = [
        None,
        *(datetime(2025, month, 1) for month in (1, 2, 3)),
        datetime(2025, 3, 9, 2, 30),
    ]
    lines = [None, "", "newcomer a b b", "a", "a b c c", "q b b", "x c-b a"]
    for line in rng.choices(friend_lists[:56], k=70) + [friend_lists[54]] * 6:
        owner, *friends = line.split(" ")
        retained_friends = [friend for friend in friends if rng.random() < 0.8]
        lines.append(" ".join([owner, *retained_friends, f"p{rng.randrange(48)}"]))
    rows = [(index, rng.choice(timestamps), line) for index, line in enumerate(lines)]
    return rows + rng.sample(rows, 10)
