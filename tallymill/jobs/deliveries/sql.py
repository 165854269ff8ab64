"""DuckDB reference queries for the input data quality checks."""

from tallymill.functions.sql import (
    parse_digits,
    parse_finite_decimal,
    parse_int32,
    trimmed,
    split_trimmed_fields,
)
from tallymill.jobs.deliveries.records import SEPARATORS
from tallymill.jobs.trips.sql import VALIDATED_LINES

_ALL_LINES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, file_name, line,
               string_split(nullif(line, ''), '{separator}') AS f FROM {table}"""
    for table, separator in SEPARATORS.items()
)

FILE_PROFILES = rf"""
    SELECT source_table, file_name, count(*) AS line_count,
           count(*) FILTER (line = '') AS empty_lines,
           count(*) - count(DISTINCT line) AS repeated_lines,
           min(len(f))::INT AS min_fields, max(len(f))::INT AS max_fields,
           count(*) FILTER (list_contains(f, '')) AS gapped_lines,
           count(*) FILTER (len(list_filter(
               f, lambda piece: regexp_matches(piece, '^[\x00-\x20]|[\x00-\x20]$'))) > 0)
               AS padded_lines
    FROM ({_ALL_LINES}) GROUP BY source_table, file_name
"""

_SELECT_PIPE_FIELDS = f"SELECT *, {split_trimmed_fields('line', '|')} AS f"
_SPLIT_MOVIE_LINES = "(SELECT *, string_split(line, '::') AS f FROM movie_lines)"
_EMPTY_FROM_THIRD_FIELD = "coalesce(list_max(f[3:]), '') = ''"

REJECT_SUMMARY = f"""
    SELECT source_table, layout, file_name, reason, count(*) AS rejected_lines,
           min(line_id) AS first_line_id
    FROM (
        SELECT 'trip_lines' AS source_table, 'trip' AS layout, file_name, line_id, reason
        FROM ({VALIDATED_LINES})
        UNION ALL SELECT 'trip_lines', 'lenient_trip', file_name, line_id, CASE
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN {parse_int32(trimmed("f[3]"))} IS NULL OR {parse_int32(trimmed("f[4]"))} IS NULL
                THEN 'bad_number' END
        FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines)
        UNION ALL SELECT 'movie_lines', 'listing', file_name, line_id, CASE
            WHEN {_EMPTY_FROM_THIRD_FIELD} THEN 'too_few_fields' END
        FROM {_SPLIT_MOVIE_LINES} WHERE contains(file_name, 'movies.dat')
        UNION ALL SELECT 'movie_lines', 'catalog_entry', file_name, line_id, CASE
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN {parse_digits(trimmed("f[1]"))} IS NULL THEN 'bad_id' END
        FROM {_SPLIT_MOVIE_LINES} WHERE contains(file_name, 'movies.dat')
        UNION ALL SELECT 'movie_lines', 'mark', file_name, line_id, CASE
            WHEN {_EMPTY_FROM_THIRD_FIELD} THEN 'too_few_fields'
            WHEN {parse_finite_decimal(trimmed("f[3]"))} IS NULL THEN 'bad_rating' END
        FROM {_SPLIT_MOVIE_LINES} WHERE NOT contains(file_name, 'movies.dat')
        UNION ALL SELECT 'movie_lines', 'rating', file_name, line_id, CASE
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN {parse_digits(trimmed("f[1]"))} + {parse_digits(trimmed("f[2]"))} IS NULL THEN 'bad_id'
            WHEN {parse_finite_decimal(trimmed("f[3]"))} IS NULL THEN 'bad_rating'
            WHEN {parse_finite_decimal(trimmed("f[3]"))} NOT BETWEEN 0 AND 5 THEN 'off_scale'
            WHEN {parse_digits(trimmed("f[4]"), 10)} IS NULL THEN 'bad_time' END
        FROM {_SPLIT_MOVIE_LINES} WHERE NOT contains(file_name, 'movies.dat')
        UNION ALL SELECT 'video_lines', 'video', file_name, line_id, CASE
            WHEN len(f) = 0 THEN 'too_few_fields'
            WHEN {parse_finite_decimal("f[-1]")} IS NULL THEN 'bad_number' END
        FROM ({_SELECT_PIPE_FIELDS} FROM video_lines)
        UNION ALL SELECT 'employee_lines', 'employee', file_name, line_id, CASE
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN {parse_int32("f[1]")} IS NULL OR {parse_int32("f[3]")} IS NULL THEN 'bad_number' END
        FROM ({_SELECT_PIPE_FIELDS} FROM employee_lines)
        UNION ALL SELECT 'relation_lines',
            if(contains(file_name, 'relation_a'), 'product', 'label'), file_name, line_id, CASE
            WHEN NOT contains(file_name, 'relation_a') THEN if(len(f) < 2, 'too_few_fields', NULL)
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN {parse_int32("f[1]")} IS NULL OR {parse_int32("f[2]")} IS NULL THEN 'bad_number' END
        FROM ({_SELECT_PIPE_FIELDS} FROM relation_lines)
        UNION ALL SELECT 'matrix_lines', 'cell', file_name, line_id, CASE
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN {parse_int32("f[2]")} IS NULL OR {parse_int32("f[3]")} IS NULL OR {parse_int32("f[4]")} IS NULL
                THEN 'bad_number' END
        FROM (SELECT *, string_split(line, ',') AS f FROM matrix_lines)
    )
    WHERE reason IS NOT NULL GROUP BY source_table, layout, file_name, reason
"""
