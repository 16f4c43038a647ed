"""A small dataset of edge cases. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

YEAR_2000_TS = 946_684_800
SECONDS_PER_YEAR = 31_557_600
LARGE_ID = 2**40 + 5
NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)

MOVIES = [
    (0, "Zero Hour (1990)", "Chase"),
    (1, "Harbour Lights (1995)", "Chase|Farce"),
    (2, "2001: Orbit (Cut 2) (1968)", "Farce|Chase"),
    (3, "Early Cut (2003)", "Fable|Fable|"),
    (4, "No Year", ""),
    (5, "Trailing Space (1999) ", None),
    (6, None, "farce"),
    (7, "Full Width (１９９９)", " Farce|Saga"),
    (8, "No Opening 1984)", "(untagged)"),
    (9, "Harbour Lights (1995)", "Saga"),
    (10, "Line Break (1991)\n", "Saga|Vérité|It's \\ {odd}"),
    (11, '"Quoted" \\ 🎬 Étoile (1999-2001)', "Chase|Farce"),
    (12, "Never Rated (2001)", "Memoir"),
    (13, "Only Held Out (1950)", "Sleuth"),
    (-3, "Negative (2000)", "Saga"),
    (LARGE_ID, "Large (1997)", "Fable"),
]

EDGE_CASE_RATING_LINES = [
    "",
    " ",
    "userId::movieId::rating::timestamp",
    "1::2::3",
    "1::2::3::4::",
    "1::2::3::4::1::2::3::4",
    "1:::2::3::4",
    "1::::3::4",
    "1,2,3,4",
    "1\t2::3.5\t946684800",
    " 1 :: 002 :: 4.0 :: -1 ",
    '"1"::2::3::4',
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::1e0::4",
    "+1::2::3::4",
    "１::2::3::4",
    "1::2::3::4\u2028",
    "1::2::3::4\u00a0",
    "1234567890123456789::2::3::4",
    "123456789012345678::2::3::999999999999999999",
    "1::2::0.49::4",
    "1::2::-0::4",
    "1::2::5.5::4",
]

EDGE_CASE_MOVIE_LINES = [
    "",
    "3::Short",
    "20",
    " 4 ::T (2000)::A::B",
    '1::"Quoted" Story, The (1995)::A',
    "1::Harbour Lights (1995)::Chase|Farce",
    "m7::Not A Number (1990)::A",
    "::No Id (1990)::A",
    "21:::Colon (1990):::A",
    "1234567890123456789::Too Long (1990)::A",
    "22::Tab\tInside \\ (1990)::",
]

FILE_NAMES = ["ratings-1.txt", "_two words 100%+é/x=1.txt", "007", ""]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all eight tables. Ratings are skewed towards one movie, one user and one duplicated row."""
    rng = random.Random(7)
    user_ids = [None, 0, -1, LARGE_ID, *range(2, 30), *[1] * 16]
    movie_ids = [None, 99, -3, LARGE_ID, *range(12), *[1] * 8]
    rating_values = [
        None,
        float("nan"),
        -1.0,
        0.0,
        5.5,
        3.75,
        *[half_stars / 2 for half_stars in range(1, 11)] * 5,
    ]
    timestamps = [
        None,
        0,
        -1,
        YEAR_2000_TS - 1,
        YEAR_2000_TS,
        *(YEAR_2000_TS + i * SECONDS_PER_YEAR // 7 for i in range(30)),
    ]

    def make_rating(extra_users=(), extra_movies=()) -> tuple:
        return tuple(
            map(
                rng.choice,
                (
                    [*user_ids, *extra_users],
                    [*movie_ids, *extra_movies],
                    rating_values,
                    timestamps,
                ),
            )
        )

    def make_holdout_rating() -> tuple:
        return make_rating(range(200, 215), (13, 98))

    rare_key_ratings = [
        (100, 2, 4.0, YEAR_2000_TS),
        (101, 97, 0.5, None),
        (2, 96, 5.0, 0),
    ]
    ratings = (
        [make_rating() for _ in range(300)]
        + [(1, 1, 4.0, YEAR_2000_TS)] * 150
        + rare_key_ratings
    )
    rng.shuffle(ratings)
    holdout = [make_holdout_rating() for _ in range(120)] + [
        (2, 2, 3.0, 200 * SECONDS_PER_YEAR)
    ]
    feed = [
        (message_id, rng.randrange(400, 500) * 3, *make_holdout_rating(), NOON)
        for message_id in range(160)
    ]
    requests = [
        (request_id, *make_holdout_rating()[:2], rng.choice(timestamps))
        for request_id in range(60)
    ]
    revisions = [
        (1, 1, "Harbour Lights (1996)", "Chase", NOON),
        (2, 1, "Received Late (1900)", "Chase", NOON - timedelta(days=1)),
        (3, 2, "Tied (1970)", "Saga", NOON),
        (4, 2, *MOVIES[2][1:], NOON),
        (5, 4, "No Year", None, NOON),
        (6, 6, None, "farce", NOON),
        (7, 99, "Now Listed (1999)", "Saga", NOON),
        (8, 99, None, None, NOON + timedelta(microseconds=1)),
    ]
    lines = [
        "\ufeff1::2::3::4",
        *map(_format_line, ratings),
        *EDGE_CASE_RATING_LINES * 2,
    ]
    return {
        "ratings": [(i * 3, *row) for i, row in enumerate(ratings)],
        "holdout_ratings": [(i, *row) for i, row in enumerate(holdout)],
        "movies": MOVIES,
        "rating_feed": rng.sample(feed + feed[:40], 200),
        "movie_revisions": revisions,
        "score_requests": requests + requests[:3] * 10,
        "rating_lines": [(rng.choice(FILE_NAMES), line) for line in lines],
        "movie_lines": [
            (line.replace("\n", ""),)
            for line in [*map(_format_line, MOVIES), *EDGE_CASE_MOVIE_LINES]
        ],
    }


def _format_line(fields: tuple) -> str:
    return "::".join("" if field is None else str(field) for field in fields)
