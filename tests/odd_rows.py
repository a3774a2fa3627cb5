"""Small synthetic dataset for a rating service, covering every data quality issue the jobs must handle."""

import math
import random
from datetime import UTC, datetime, timedelta

GUEST_USER_ID = 417
HEAVY_USER_ID = 900
ISOLATED_USER_ID = 901
LARGE_ID = 5_000_000_000
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_EDGE_CASE_MOVIES = [
    (1, "Plain (1995)", "Action|Comedy"),
    (2, "Padded (1996) \t\u00a0", "comedy|Comedy||Comedy"),
    (3, "No Year", "(no genres listed)"),
    (4, "(1997) Leading", None),
    (5, None, ""),
    (6, "", " Drama|Drama"),
    (7, 'Comma, "Quote" \\ and Émoji 🎬 (2011)', "Kids' Tales|Sci-Fi"),
    (8, "Range (2001-2003)", "A.B|`tick`"),
    (9, "Twice (1980) (2019)", "Drama"),
    (10, "Wide Digits (１９９９)", "Drama|(no genres listed)"),
    (-11, "Negative Id (2010)", "Action"),
    (LARGE_ID, "Large Id (2020)", "Sci-Fi"),
]
UNRATED_MOVIE_ROWS = [(100, "Unrated (1950)", "Western"), (101, None, None)]
UNLISTED_MOVIE_IDS = [200, 201]


def movies() -> list[tuple]:
    rng = random.Random(1)
    genres = ["Action", "Comedy", "Drama", "Sci-Fi"]
    regular_movies = [
        (i, f"Film {i} ({rng.randint(1960, 2022)})", "|".join(rng.sample(genres, 2)))
        for i in range(20, 80)
    ]
    return _EDGE_CASE_MOVIES + regular_movies + UNRATED_MOVIE_ROWS


def ratings() -> list[tuple]:
    rng = random.Random(2)
    movie_ids = [
        movie[0] for movie in movies()[: -len(UNRATED_MOVIE_ROWS)]
    ] + UNLISTED_MOVIE_IDS
    base_ratings = {movie_id: rng.gauss(3.4, 0.7) for movie_id in movie_ids}

    def generate_rating(user_id: int, movie_id: int) -> tuple:
        rating = (
            round(
                2 * (base_ratings[movie_id] + (user_id % 5 - 2) / 3 + rng.gauss(0, 0.5))
            )
            / 2
        )
        return (
            user_id,
            movie_id,
            min(5.0, max(0.5, rating)),
            1_400_000_000 + 40_000_000 * rng.randint(0, 7),
        )

    rows = [
        generate_rating(user_id, movie_id)
        for user_id in [*range(-2, 58), LARGE_ID]
        for movie_id in rng.sample(movie_ids, rng.randint(1, 14))
    ]
    rows += [generate_rating(user_id, 1) for user_id in range(0, 58, 2)]
    rows += [
        generate_rating(GUEST_USER_ID, rng.choice(movie_ids[:50])) for _ in range(200)
    ] + [(GUEST_USER_ID, 1, 4.0, 1_700_000_000)] * 120
    rows += [generate_rating(HEAVY_USER_ID, movie_id) for movie_id in movie_ids] + [
        (HEAVY_USER_ID, 2, 5.0, 1_800_000_000)
    ]
    rows += [(ISOLATED_USER_ID, 300, 3.0, 1), (ISOLATED_USER_ID, 301, 4.5, 2)]
    rows += [
        row
        for user_id in range(500, 516)
        for row in ((user_id, 1, 4.0, 10), (user_id, 9, 4.5, 20))
    ]
    rows += [
        (3, 20, rating, 1_500_000_000)
        for rating in (None, None, math.nan, -1.0, 0.0, 7.0, 3.3)
    ]
    rows += [
        (4, 21, 4.0, ts)
        for ts in (None, 0, -1, 1_600_000_000_000, 1_609_459_199, 2**63 - 1, -(2**63))
    ]
    rows += [(902, 5, 4.0, 5), (903, 5, None, None), (903, 200, 2.0, 7)]
    rng.shuffle(rows)
    return rows


def rating_feed() -> list[tuple]:
    rng = random.Random(3)
    existing_ratings = [
        row for row in ratings() if row[3] is not None and abs(row[3]) < 2**40
    ]
    events = []
    for event_id in range(1, 241):
        received_at = START_TIME + timedelta(
            seconds=rng.randint(0, 10 * 86_400), microseconds=rng.randint(0, 999_999)
        )
        user_id, movie_id, _, existing_ts = rng.choice(existing_ratings)
        received_ts = int(received_at.timestamp())
        ts = rng.choice(
            [
                received_ts,
                received_ts,
                received_ts + 50,
                received_ts - 86_400,
                received_ts - 86_401,
                existing_ts,
                existing_ts - 1,
                None,
            ]
        )
        rating = rng.choice(
            [0.5, 2.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0, None, 7.0, math.nan]
        )
        user_id = rng.choice([user_id, user_id, 2_000 + event_id % 9])
        movie_id = rng.choice([movie_id, movie_id, 100])
        events.append((event_id, user_id, movie_id, rating, ts, received_at))
    events += [
        (300, 7, 22, 1.0, 1_900_000_000, START_TIME),
        (301, 7, 22, 2.0, 1_900_000_000, START_TIME),
    ]
    return events + rng.sample(events, 30)


def score_requests() -> list[tuple]:
    rng = random.Random(4)
    user_ids = [
        None,
        77_777,
        GUEST_USER_ID,
        ISOLATED_USER_ID,
        902,
        500,
        LARGE_ID,
        *range(20),
    ]
    movie_ids = [None, 88_888, 100, 200, 1, 5, 20, 33, LARGE_ID]
    return [
        (request_id, rng.choice(user_ids), rng.choice(movie_ids), START_TIME)
        for request_id in range(150)
    ]


def ranked_lists() -> list[tuple]:
    rng = random.Random(5)
    movie_ids = [None, 1, 1, 100, 200, *range(20, 45)]
    rankings = [
        None,
        [],
        *(rng.choices(movie_ids, k=rng.randint(1, 30)) for _ in range(60)),
    ]
    rankers = ["alpha", "Alpha", None]
    user_ids = [None, GUEST_USER_ID, GUEST_USER_ID, 2_001, 2_002, HEAVY_USER_ID, 77_777]
    rows = [
        (list_id, rng.choice(rankers), rng.choice(user_ids), ranking)
        for list_id, ranking in enumerate(rankings)
    ]
    return [
        *rows,
        (100, "unjudged", None, [1]),
        (101, "alpha", GUEST_USER_ID, None),
        (102, "alpha", GUEST_USER_ID, []),
    ]


# Raw CSV lines, many deliberately malformed, each paired with its expected status. A status of None means the line is skipped.
RATING_LINES = [
    ("\ufeffuserId,movieId,rating,timestamp\r", None),
    (None, None),
    ("", None),
    ("\r", None),
    ("1,2,3.5,100", "ok"),
    ("1,2,3.5,100", "ok"),
    ('\ufeff"1","2","04.500","007"\r', "ok"),
    ('1,2,"",', "ok"),
    ("999999999999999999,0,5,0", "ok"),
    ("1,2,0.5,1", "ok"),
    ("1,2,3.5", "bad_shape"),
    ("1,2,3.5,100,", "bad_shape"),
    ('1,"2,3.5,100', "bad_shape"),
    ('1,2",3.5,100', "bad_shape"),
    ('"1"x,2,3.5,100', "bad_shape"),
    ('"' + '""' * 50_000, "bad_shape"),
    (",2,9,x", "bad_id"),
    (" 1,2,3.5,100", "bad_id"),
    ("1,-2,3.5,100", "bad_id"),
    ("1000000000000000000,2,3.5,100", "bad_id"),
    ("١,2,3.5,100", "bad_id"),
    ("1,2,3.25,x", "bad_rating"),
    ("1,2,0,100", "bad_rating"),
    ("1,2,5.5,100", "bad_rating"),
    ("1,2,.5,100", "bad_rating"),
    ("1,2,4.,100", "bad_rating"),
    ("1,2,4.50000000000000000001,100", "bad_rating"),
    ('1,2,"3,5",100', "bad_rating"),
    ("1,2,NaN,100", "bad_rating"),
    ("1,2,3.5,-1", "bad_time"),
    ("1,2,3.5,100\r\r", "bad_time"),
]

MOVIE_LINES = [
    ("movieId,title,genres", None),
    (None, None),
    ("1,Plain (1995),Action|Comedy", "ok"),
    ("2,First Try,Drama", "ok"),
    ('2,"Second, ""Better"" Try \\",Drama\r', "ok"),
    ('5,"",', "ok"),
    ("101,,", "ok"),
    ("400, Ünïcode\u2028 🎬 , Drama", "ok"),
    ('401,"' + "long, " * 20_000 + '",Drama', "ok"),
    ("3,Comma, Outside,Drama", "bad_shape"),
    ('3,"Unclosed,Drama', "bad_shape"),
    ('3,Stray " Quote,Drama', "bad_shape"),
    ("3,Too Few", "bad_shape"),
    ("m3,Title,Drama", "bad_id"),
    (",Title,Drama", "bad_id"),
]


def number_lines(lines: list[tuple]) -> list[tuple]:
    return [
        (line_number, f"part{line_number // 8}.csv", text)
        for line_number, (text, _) in enumerate(lines)
    ]


def tables() -> dict[str, list[tuple]]:
    return {
        "ratings": ratings(),
        "movies": movies(),
        "rating_feed": rating_feed(),
        "score_requests": score_requests(),
        "ranked_lists": ranked_lists(),
        "rating_lines": number_lines(RATING_LINES),
        "movie_lines": number_lines(MOVIE_LINES),
    }
