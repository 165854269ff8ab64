"""Small synthetic test tables with deliberately corrupted rows.

Fields have low cardinality to produce duplicate keys and ranking ties. One hot key holds about a
third of each table's rows, and some fields are randomly replaced with malformed values.
"""

import random
from datetime import date, datetime, timedelta

from tests.helpers import make_line_rows

EDGE_CASE_INTEGERS = (
    *(
        "",
        " ",
        " 7 ",
        "\t7",
        "\x007",
        "7\x7f",
        "7\x85",
        "7\xa0",
        "+7",
        "-7",
        "007",
        "+",
        "1.0",
    ),
    *("1e1", "1_0", "0x1", "x", "2147483647", "2147483648", "-2147483648", "9" * 19),
    "\N{ARABIC-INDIC DIGIT SEVEN}",
)
EDGE_CASE_DECIMALS = (
    "3,5",
    "NaN",
    "Infinity",
    "1e999",
    "4e0",
    ".5",
    "5.",
    "+2",
    "-1",
    "4d",
    " 4.5 ",
    "",
)
EDGE_CASE_DATES = (
    *(
        "2/30/2024",
        "2/29/2023",
        "2/29/2024",
        "13/45/2015",
        "0/0/2024",
        "1/1/0",
        "1/1/10000",
        "1/2",
    ),
    *("10/10/1582", "1/1/15", " 1/ 2/2024 ", "1 /2/2024", "1//2/2024", "1/2/2024 9:30"),
    "+1/2/2024",
    *(
        "2024-01-02",
        "1/2/2024/9",
        "1/ /2024",
        "00001/2/2024",
        "12/31/9999",
        "",
        " ",
        "date",
    ),
)
GENRES = (*["Fantasy", "Drama"] * 2, "War", "Noir", " Drama", "fantasy", "Fantasy ", "")

# NFC and NFD forms of one letter, and two characters that sort differently in UTF-8 and UTF-16.
UNICODE = (
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
)
TEXTS = ("a", "B", "b", "a b", "a,b", " a", "a ", " ", '"q', *UNICODE)
WORDS = ("ve", "ve", "ve", "", "", "elm", "Elm", "a\tb", "(x,1)", "\xa0", *UNICODE)

# Both the weekly deliveries and the ratings span a daylight saving time transition.
WEEKS = 11
RATINGS_START = datetime(2023, 3, 10)


class _RandomDataGenerator(random.Random):
    def key(self, cardinality):
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def spoil(self, value, alternatives, rate=0.08):
        return self.choice(alternatives) if self.random() < rate else value

    def integer(self, value):
        return self.spoil(str(value), EDGE_CASE_INTEGERS)

    def nullable(self, *values):
        return tuple(self.spoil(value, [None], 0.04) for value in values)

    def line(self, separator, *fields):
        fields = list(fields)
        if self.random() < 0.1:
            fields.insert(
                self.randint(0, len(fields)), self.choice(("", "", "extra", ":"))
            )
        if self.random() < 0.06:
            del fields[self.randrange(len(fields)) :]
        return separator.join(fields)

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 10

    def deliveries(self, lines_per_file, **line_factories):
        weekly_deliveries = (
            {
                f"{week:02}-{name.replace('__', '.')}": self.with_copies(
                    [make_line() for _ in range(lines_per_file)]
                )
                for name, make_line in line_factories.items()
            }
            for week in range(WEEKS)
        )
        return make_line_rows(*weekly_deliveries)

    def title(self):
        year = self.choice(
            ("(1994)", "(1999) ", "(2000)", "(0007)", "(94)", "(1994) II", "")
        )
        return f"{self.choice(TEXTS)} {year}"

    def genres(self):
        genre_text = "|".join(self.choices(GENRES, k=self.randint(0, 4)))
        return self.spoil(genre_text, (" ", "| |", "\tWar"))

    def mark(self):
        return self.spoil(str(self.randint(0, 10) / 2), EDGE_CASE_DECIMALS, 0.15)

    def region(self):
        return self.spoil(f"Z{self.key(14)}", ("z0", " Z0", "Z0 !", "", " "))

    def code(self):
        return self.spoil(f"k{self.key(150)}", ("K0", " k0", "k1 ", " "))

    def matrix_name(self):
        return self.spoil(
            self.choice(("matrix_a", "matrix_b")), ("matrix_a ", "MATRIX_B", "old")
        )


def _generate_line_tables(rng):
    def make_movie_line():
        return rng.line("::", rng.integer(rng.key(50)), rng.title(), rng.genres())

    def make_rating_line():
        rated_at = RATINGS_START + timedelta(hours=rng.key(9) * 400)
        seconds = int((rated_at - datetime(1970, 1, 1)).total_seconds())
        timestamp = rng.spoil(
            rng.integer(seconds), (f"{seconds}000", "0", "9999999999")
        )
        ids = rng.integer(rng.key(30)), rng.integer(rng.key(50))
        return rng.line("::", *ids, rng.mark(), timestamp)

    def make_trip_line():
        day = rng.spoil(
            f"{rng.randint(11, 12)}/{rng.key(28) + 1}/2023", EDGE_CASE_DATES, 0.3
        )
        counts = (rng.integer(rng.randint(-2, 50)) for _ in range(2))
        return rng.line(",", rng.region(), day, *counts)

    def make_video_line():
        text_fields = (
            f"v{rng.key(400)}",
            f"u{rng.key(9)}",
            "12",
            TEXTS[rng.key(len(TEXTS))],
        )
        int_fields = rng.integer(rng.randint(1, 900)), rng.integer(rng.randint(0, 900))
        return rng.line(
            "|", *text_fields, *int_fields, *["v1"] * rng.randint(0, 2), rng.mark()
        )

    def make_employee_line():
        emp_id = rng.integer(rng.key(300))
        salary = rng.integer(rng.key(40) * 100)
        dept_id = rng.spoil(f"d{rng.key(5)}", TEXTS)
        return rng.line("|", emp_id, dept_id, salary, rng.choice(TEXTS))

    def make_product_line():
        return rng.line(
            "|", rng.integer(rng.key(60)), rng.integer(rng.key(3)), rng.code()
        )

    def make_cell_line():
        numbers = rng.key(9), rng.key(9), rng.randint(-3, 3)
        edge_cases = [text for text in EDGE_CASE_INTEGERS if len(text) < 10]
        return rng.line(
            ",", rng.matrix_name(), *(rng.spoil(str(n), edge_cases) for n in numbers)
        )

    return {
        "text_lines": rng.deliveries(
            12,
            notes__txt=lambda: " ".join(rng.choices(WORDS, k=rng.randint(0, 6))),
            rare__txt=lambda: f"w{rng.key(40)}",
            blank__txt=lambda: rng.choice(("", " ", "   ")),
        ),
        "movie_lines": rng.deliveries(
            30, movies__dat=make_movie_line, ratings__dat=make_rating_line
        ),
        "trip_lines": rng.deliveries(70, trips__csv=make_trip_line),
        "video_lines": rng.deliveries(50, videos__txt=make_video_line),
        "employee_lines": rng.deliveries(50, employees__txt=make_employee_line),
        "relation_lines": rng.deliveries(
            14,
            relation_a=make_product_line,
            labels=lambda: rng.line("|", rng.code(), rng.choice(TEXTS)),
        ),
        "matrix_lines": rng.deliveries(
            15, matrix_a=make_cell_line, matrix_b=make_cell_line
        ),
    }


def _generate_structured_tables(rng):
    def make_rating():
        days = rng.choice((0, 0, 0, 30, 95, 210, 400))
        rated_at = RATINGS_START + timedelta(days=days, minutes=30 * rng.randrange(200))
        rated_at += timedelta(microseconds=rng.choice((0, 0, 0, 1)))
        delay = rng.choice(
            (0, 60, 60, 900, 86_400, 86_400.5, -86_400, -86_401, -0.5, 4_000_000)
        )
        rating = rng.spoil(
            rng.randint(0, 10) / 2, (-1.0, 5.5, 3.3, float("nan"), float("inf"))
        )
        movie_id = rng.key(45)
        values = rng.nullable(
            rng.key(40), movie_id, 0.0 if movie_id == 7 else rating, rated_at
        )
        return (*values, rated_at + timedelta(seconds=delay))

    def make_trip_report():
        day = date(2023, 8, 1) + timedelta(days=rng.choice((0, 75)) + rng.randrange(50))
        trips = rng.spoil(rng.randint(20, 30), (-5, 0, 900, 2**31 - 1))
        return rng.nullable(rng.region(), day, rng.randint(-1, 3), trips)

    def make_cell():
        name = rng.spoil(rng.matrix_name(), ["vector_x"], 0.15)
        value = rng.spoil(
            rng.randint(-3, 3), [2**31 - 1], 0.1 if name == "matrix_b" else 0
        )
        return rng.nullable(
            name, rng.key(70) * 2**33 - 9, rng.key(70) * 2**33 - 9, value
        )

    def make_text():
        return "".join(
            word + rng.choice(" \n\r") for word in rng.choices(WORDS + TEXTS, k=30)
        )

    def make_vector():
        edge_cases = (None, float("nan"), float("inf"))
        return [rng.spoil(rng.random(), edge_cases) for _ in range(rng.randint(0, 5))]

    ratings = rng.with_copies([make_rating() for _ in range(1500)])
    late_duplicates = [
        (*row[:4], row[4] + timedelta(days=200)) for row in ratings[::20]
    ]
    return {
        "ratings": ratings + late_duplicates,
        "movies": [
            (n, *rng.nullable(rng.title(), rng.genres())) for n in [*range(40), 99]
        ],
        "trip_reports": rng.with_copies([make_trip_report() for _ in range(1200)]),
        "matrix_cells": rng.with_copies([make_cell() for _ in range(420)]),
        "documents": [
            (n, *rng.nullable(make_text()), rng.choice(("en", "EN", None)))
            for n in range(40)
        ],
        "embeddings": [(n, *rng.nullable(make_vector())) for n in range(60)],
    }


def _generate_dense_tables(rng):
    def make_segments(row_step, column_step):
        def make_segment():
            values = (
                rng.spoil(rng.randint(-9, 9), [-(10**8)], 0.01)
                for _ in range(rng.key(9))
            )
            position = row_step * (rng.key(20) - 4), column_step * (rng.key(20) - 4)
            return rng.nullable(*position, list(rng.nullable(*values)))

        rows = rng.with_copies([make_segment() for _ in range(150)])
        return [(segment_id, *row) for segment_id, row in enumerate(rows)]

    return {"dense_a": make_segments(2**40, 170), "dense_b": make_segments(170, 255)}


def _generate_linked_videos(rng, first_line_id):
    def make_video_line():
        related_ids = (
            rng.spoil(f"v{rng.key(500)}", (" v1", "V1")) for _ in range(rng.key(7))
        )
        return rng.line(
            "|", f"v{rng.key(400)}", "u0", "1", "a", "2", "3", *related_ids, rng.mark()
        )

    rows = make_line_rows({"linked-videos.txt": [make_video_line() for _ in range(80)]})
    return [(first_line_id + offset, *row[1:]) for offset, row in enumerate(rows)]


def generate_edge_case_tables(seed=0):
    """Generate rows for every table, deterministically for a given seed."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_line_tables(rng),
        **_generate_structured_tables(rng),
        **_generate_dense_tables(rng),
    }
    tables["video_lines"] += _generate_linked_videos(
        rng, tables["video_lines"][-1][0] + 1
    )
    return tables
