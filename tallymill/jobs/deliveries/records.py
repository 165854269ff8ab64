"""Field separators and record layouts for each table of delimited lines."""

from tallymill.jobs.employees.records import parse_employees
from tallymill.jobs.matrices.records import parse_cells
from tallymill.jobs.movies.records import (
    movie_lines,
    parse_catalog_entries,
    parse_listings,
)
from tallymill.jobs.products.records import (
    label_lines,
    parse_labels,
    parse_products,
    product_lines,
)
from tallymill.jobs.ratings.records import (
    parse_rating_values,
    parse_ratings,
    filter_rating_lines,
)
from tallymill.jobs.trips.records import parse_trips, parse_trips_leniently
from tallymill.jobs.videos.records import parse_videos

SEPARATORS = {
    "movie_lines": "::",
    "trip_lines": ",",
    "video_lines": "|",
    "employee_lines": "|",
    "relation_lines": "|",
    "matrix_lines": ",",
}

# Every parser the jobs use, keyed by table and layout name.
LAYOUTS = {
    "movie_lines": {
        "listing": lambda lines: parse_listings(movie_lines(lines)),
        "catalog_entry": lambda lines: parse_catalog_entries(movie_lines(lines)),
        "mark": lambda lines: parse_rating_values(filter_rating_lines(lines)),
        "rating": lambda lines: parse_ratings(filter_rating_lines(lines)),
    },
    "trip_lines": {"trip": parse_trips, "lenient_trip": parse_trips_leniently},
    "video_lines": {"video": parse_videos},
    "employee_lines": {"employee": parse_employees},
    "relation_lines": {
        "product": lambda lines: parse_products(product_lines(lines)),
        "label": lambda lines: parse_labels(label_lines(lines)),
    },
    "matrix_lines": {"cell": parse_cells},
}
