"""Small synthetic input tables that cover edge cases.

The data satisfies only the table constraints: ids are unique except in exact duplicate rows, and required
columns are non-null. Values are drawn from short lists so that ties, duplicates and collisions are common.
"""

from __future__ import annotations

import unicodedata
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from searchtide import schemas
from searchtide.plans.common import ANCHOR_KEYWORD

STORABLE_KEYWORDS = [
    ANCHOR_KEYWORD,
    unicodedata.normalize("NFD", ANCHOR_KEYWORD),
    "phim",
    "Phim",
    "phím",
    " phim",
    "phim ",
    "phi",
    "bóng đá",
    "BONG  DA",
    "o'neil",
    'say "hi", \\ twice',
    "two\nlines\r\n",
    "`a.b`",
    "NaN",
    "2020",
    " ",
    "",
    "～",
    "🎵",
    "🎵" * 255,
]
KEYWORDS = [*STORABLE_KEYWORDS, "x" * 256]

HEADERS = [
    "News/Events",
    "Film",
    "News_Events",
    "Film",
    "",
    "row_pos",
    'Ẩm "thực", 50%',
    "y" * 256,
]
CATEGORIES = [
    "News_Events",
    "News/Events",
    "Film",
    "film",
    "",
    'Ẩm "thực", 50%',
    "é" * 255,
    None,
]

TIMEFRAMES = ["2020-01-01 2020-12-31", "2019-01-01 2020-12-31", "2020-07-01 2021-06-30"]
SCORES = [None, 0, 0, 1, 10, 10, 49, 50, 50, 80, 100, -1]

DATE_TEXTS = [
    None,
    "2020-02-29",
    " 2020-03-01 ",
    "2020-01-05 23:59:59",
    "0001-01-01",
    "1582-10-10",
]
BAD_DATE_TEXTS = [
    "",
    "2021-02-29",
    "2020-1-5",
    "0000-01-01",
    "2020-01-05\n",
    "\t2020-01-05",
    "2020-01-05 24:00:00",
    "2020-01-05T10:00:00",
    "2020-01-05  10:00:00",
    "２０２０-01-05",
]
VALUE_TEXTS = [
    None,
    "0",
    "+7",
    " 42 ",
    "-2147483648",
    "2147483647",
    "0" * 40 + "5",
    "-0",
]
BAD_VALUE_TEXTS = [
    "",
    "<1",
    "NaN",
    "12.0",
    "2147483648",
    "9" * 50,
    "1e2",
    "7\n",
    "４２",
    "+",
    "- 1",
]

MONTH_KEYS = [
    "2020/3",
    "2020/03",
    "2019/12",
    "2020/1",
    "2021/1",
    "1969/12",
    "1000/1",
    "9999/12",
]
BAD_MONTH_KEYS = [
    None,
    "",
    "2020/0",
    "2020/00",
    "2020/13",
    "2020/003",
    "0999/1",
    "2020/3\n",
    " 2020/3",
]


def generate_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    rng = Random(seed)
    headers = {
        f"c{position:02d}": header for position, header in enumerate(HEADERS, start=1)
    }
    sheet = _sheet_rows(rng, len(headers))
    table_specs = {
        "sheet_headers": (schemas.SHEET_HEADERS, list(headers.items())),
        "keyword_sheet": (schemas.sheet_schema(headers), sheet),
        "load_runs": (schemas.LOAD_RUNS, _load_runs(rng)),
        "interest_responses": (schemas.RESPONSES, _responses(rng, sheet)),
        "trend_facts": (schemas.FACTS, _facts(rng)),
        "legacy_facts": (schemas.LEGACY_FACTS, _legacy_facts(rng)),
        "staged_rows": (schemas.STAGED_ROWS, _staged_rows(rng)),
        "interest_feed": (schemas.FEED, _events(rng)),
        "month_lookups": (schemas.MONTH_LOOKUPS, _lookups(rng)),
    }
    table_specs["gap_responses"] = (
        schemas.RESPONSES,
        _gap_responses(Random(seed), table_specs["trend_facts"][1]),
    )
    return {
        name: pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))],
            to_arrow_schema(schema),
        )
        for name, (schema, rows) in table_specs.items()
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _with_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique id to each row, including negative ids and ids a double cannot represent exactly."""
    offsets = rng.sample(range(3 * len(rows)), len(rows))
    return [
        (rng.choice([-(2**61), 0, 2**62]) + n, *row) for n, row in zip(offsets, rows)
    ]


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_date(rng: Random) -> date | None:
    edge_cases = [
        None,
        date(1969, 12, 31),
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2021, 1, 1),
    ]
    return rng.choice(
        [*edge_cases, *(date(2019, 12, 1) + timedelta(weeks=n) for n in range(16))]
    )


def _random_timestamp(rng: Random) -> datetime | None:
    day = _random_date(rng)
    time_of_day = rng.choice(
        [timedelta(0)] * 4 + [timedelta(hours=2), timedelta(1, microseconds=-1)]
    )
    return (
        day
        and datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + time_of_day
    )


def _random_arrival_time(rng: Random) -> datetime:
    offset = timedelta(weeks=rng.randrange(6), microseconds=rng.choice([0, 0, 1, -1]))
    return datetime(2020, 3, 1, tzinfo=timezone.utc) + offset


def _sheet_rows(rng: Random, n_columns: int) -> list[tuple]:
    complete_rows = [tuple(rng.choices(KEYWORDS, k=n_columns)) for _ in range(5)]
    cell_values = [
        *KEYWORDS,
        "never asked",
        "always fails",
        "no data",
        "no interest",
        *[None] * 12,
    ]
    return _with_ids(
        rng,
        complete_rows
        + [tuple(rng.choices(cell_values, k=n_columns)) for _ in range(14)],
    )


def _timeline(rng: Random, n_keywords: int) -> list | None:
    def make_point() -> tuple | None:
        n_scores = max(0, n_keywords + rng.choice([0, 0, 0, 0, -1, 1]))
        scores = rng.choices(SCORES, k=n_scores) if rng.random() < 0.95 else None
        is_partial = rng.choice([False, False, False, True, None])
        return (
            (_random_timestamp(rng), scores, is_partial)
            if rng.random() < 0.97
            else None
        )

    n_points = rng.choice([None, 0, 1, 8, 20, 20, 20, 20, 20, 20])
    return None if n_points is None else [make_point() for _ in range(n_points)]


def _responses(rng: Random, sheet: list[tuple]) -> list[tuple]:
    requests = [
        ([keyword], timeframe)
        for keyword in [*KEYWORDS, "unlisted", None]
        for timeframe in TIMEFRAMES
    ]
    for column in list(zip(*sorted(sheet)))[1:]:
        sheet_keywords = [keyword for keyword in column if keyword is not None]
        requests += [
            (sheet_keywords[start : start + 5], TIMEFRAMES[0])
            for start in range(0, len(sheet_keywords), 5)
        ]
    for _ in range(25):
        compared_keywords = rng.choices(
            [*KEYWORDS, None, *[ANCHOR_KEYWORD] * 8], k=rng.choice([0, 2, 3, 7])
        )
        requests.append((compared_keywords, TIMEFRAMES[0]))

    default_params = ("VN", 0, "")
    rows = [
        (
            _random_arrival_time(rng),
            keywords,
            timeframe,
            *rng.choice(
                [default_params] * 15
                + [("TH", 0, ""), ("VN", 16, ""), ("VN", 0, "news")]
            ),
            rng.choice(["ok"] * 10 + ["throttled", "error", "OK"]),
            _timeline(rng, len(keywords)),
        )
        for keywords, timeframe in requests
        for _ in range(rng.randint(1, 3))
    ]
    no_interest_timeline = [
        (_random_arrival_time(rng), [0, 9], False),
        (_random_arrival_time(rng), [None], False),
    ]
    for keyword, *response in [
        ("always fails", "error", None),
        ("no data", "ok", []),
        ("no interest", "ok", no_interest_timeline),
    ]:
        rows.append(
            (
                _random_arrival_time(rng),
                [keyword],
                TIMEFRAMES[0],
                *default_params,
                *response,
            )
        )
    return _with_duplicates(rng, _with_ids(rng, rows))


def _facts(rng: Random) -> list[tuple]:
    random_rows = [
        (
            rng.choice(STORABLE_KEYWORDS),
            _random_date(rng),
            rng.choice(SCORES),
            rng.choice(CATEGORIES),
        )
        for _ in range(700)
    ]
    weeks = [date(2019, 6, 2) + timedelta(weeks=n) for n in range(85)]
    weekly_rows = [
        (keyword, week, rng.choice(SCORES), "Film")
        for keyword in rng.sample(STORABLE_KEYWORDS, 5)
        for week in weeks
    ]
    constant_rows = [
        (keyword, week, 100, "Film") for keyword in ("flat", "Flat") for week in weeks
    ]
    daily_rows = [
        (ANCHOR_KEYWORD, date(2020, 2, 20) + timedelta(n % 15), n % 7, "Film")
        for n in range(400)
    ]
    edge_case_rows = [
        ("huge", date(2020, 5, 3), 2**31 - 1, "Film"),
        ("huge", date(2020, 5, 10), 2**31 - 1, "Film"),
        ("huge", date(2019, 5, 10), -(2**31), "Film"),
        ("no value", date(2020, 5, 3), None, "Only nulls"),
        ("no date", None, 7, "Film"),
        ("zero", date(2017, 1, 1), 0, "Only zeros"),
    ]
    return _with_ids(
        rng, random_rows + weekly_rows + constant_rows + daily_rows + edge_case_rows
    )


def _gap_responses(rng: Random, facts: list[tuple]) -> list[tuple]:
    """Generate responses for the gaps in one category's time series, padded by 140 days on each side."""
    non_null_facts = [fact for fact in facts if None not in fact]
    keyword_dates = sorted(
        {
            (keyword, day)
            for _, keyword, day, _, category in non_null_facts
            if category == "Film"
        }
    )
    rows = [
        (
            _random_arrival_time(rng),
            [keyword],
            f"{prev_date - timedelta(139)} {next_date + timedelta(139)}",
            *rng.choice(
                [("VN", 0, "", "ok")] * 6
                + [("TH", 0, "", "ok"), ("VN", 0, "", "error")]
            ),
            _timeline(rng, 1),
        )
        for (keyword, prev_date), (next_keyword, next_date) in pairwise(keyword_dates)
        if keyword == next_keyword and (next_date - prev_date).days > 7
        for _ in range(rng.randrange(4))
    ]
    return _with_duplicates(rng, _with_ids(rng, rows))


def _legacy_facts(rng: Random) -> list[tuple]:
    def right_pad(text: str | None) -> str | None:
        return text if text is None else text.ljust(100)

    templates = [
        "['{}']",
        "['{}']",
        '["{}"]',
        "{}",
        "['{}\"]",
        "['['{}']']",
        "['{}']\t",
    ]
    wrapped_keywords = [
        template.format(keyword)
        for template in templates
        for keyword in STORABLE_KEYWORDS[:-1]
    ]
    keywords = [*wrapped_keywords, *["['phim']"] * 40, *[None, "[']"] * 3]
    rows = [
        (
            _random_date(rng),
            right_pad(rng.choice(keywords)),
            rng.choice(SCORES),
            right_pad(category),
        )
        for category in rng.choices(CATEGORIES, k=600)
    ]
    return _with_ids(rng, rows)


def _staged_rows(rng: Random) -> list[tuple]:
    def make_row(batch_id: int, **overrides: str | None) -> tuple:
        fields = {
            "keyword": rng.choice(STORABLE_KEYWORDS),
            "date_text": rng.choice(DATE_TEXTS),
            "value_text": rng.choice(VALUE_TEXTS),
            "trend_type": rng.choice(CATEGORIES),
        }
        return (batch_id, *{**fields, **overrides}.values())

    invalid_cases = [
        {"keyword": None, "date_text": ""},
        {"keyword": "🎵" * 256},
        {"trend_type": "y" * 5000, "value_text": "?"},
        *({"date_text": text} for text in BAD_DATE_TEXTS),
        *({"value_text": text} for text in BAD_VALUE_TEXTS),
    ]
    valid_rows = [
        make_row(rng.choice([-7, 1, 2, 3, 5, 5, 5, 2**62])) for _ in range(120)
    ]
    return _with_ids(
        rng,
        valid_rows + [make_row(rng.choice([2, 4]), **case) for case in invalid_cases],
    )


def _events(rng: Random) -> list[tuple]:
    def make_event(keyword: str, category: str | None, ts: datetime | None) -> tuple:
        is_partial = rng.choice([False, False, True, True, None])
        return (
            _random_arrival_time(rng),
            keyword,
            category,
            ts,
            rng.choice(SCORES),
            is_partial,
        )

    random_events = [
        make_event(
            rng.choice(STORABLE_KEYWORDS),
            rng.choice(["Film", "", None]),
            _random_timestamp(rng),
        )
        for _ in range(500)
    ]
    week = datetime(2020, 3, 1, tzinfo=timezone.utc)
    polled_events = [
        make_event(keyword, "Film", week)
        for keyword in STORABLE_KEYWORDS * 6 + [ANCHOR_KEYWORD] * 200
    ]
    return _with_duplicates(rng, _with_ids(rng, random_events + polled_events))


def _load_runs(rng: Random) -> list[tuple]:
    valid_ranges = [tuple(timeframe.split()) for timeframe in TIMEFRAMES * 2] + [
        ("2022-01-01", "2022-01-01")
    ]
    invalid_ranges = [
        (None, "2020-12-31"),
        ("2020-01-01", ""),
        ("2020-01-01 ", "2020-12-31"),
        ("2020-1-1", "2020-12-31"),
        ("2021-01-01", "2021-02-29"),
        ("2020-12-31", "2020-01-01"),
    ]
    return _with_ids(rng, valid_ranges + invalid_ranges)


def _lookups(rng: Random) -> list[tuple]:
    keywords = [*rng.sample(KEYWORDS, 5), ANCHOR_KEYWORD, ANCHOR_KEYWORD, None]
    return _with_ids(
        rng,
        [(keyword, key) for keyword in keywords for key in MONTH_KEYS + BAD_MONTH_KEYS],
    )
