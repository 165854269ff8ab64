"""DuckDB reference queries that give the exact expected results of the trip jobs."""

from tallymill.functions.sql import (
    day_label,
    parse_int32,
    trimmed,
    split_trimmed_fields,
)

VALIDATED_LINES = f"""
    WITH split AS (SELECT *, {split_trimmed_fields("line", ",")} AS f FROM trip_lines),
    dated AS (SELECT *, {split_trimmed_fields("f[2]", "/")} AS p FROM split),
    typed AS (
        SELECT *, f[1] AS region_code, {parse_int32("f[3]")} AS vehicles, {parse_int32("f[4]")} AS trips,
               {parse_int32("p[1]")} AS m, {parse_int32("p[2]")} AS d, {parse_int32("p[3]")} AS y
        FROM dated
    )
    SELECT *, CASE WHEN y BETWEEN 1 AND 9999 THEN TRY(make_date(y, m, d)) END AS report_date,
           CASE WHEN len(f) < 4 THEN 'too_few_fields'
                WHEN m IS NULL OR d IS NULL OR y IS NULL THEN 'unreadable_date'
                WHEN report_date IS NULL THEN 'impossible_date'
                WHEN vehicles IS NULL OR trips IS NULL THEN 'bad_number' END AS reason
    FROM typed
"""

COMPLETE_REPORTS = """
    SELECT *, date_trunc('month', report_date)::DATE AS month_start
    FROM trip_reports WHERE COLUMNS(*) IS NOT NULL
"""

DAILY_TRIPS = """
    SELECT region_code, report_date, sum(trips)::BIGINT AS trips FROM trip_reports
    WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND trips IS NOT NULL
    GROUP BY region_code, report_date
"""

WEEKDAY_TOTALS = f"""
    SELECT region_code, {day_label("report_date")} AS day_label,
           sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
    FROM ({VALIDATED_LINES}) WHERE reason IS NULL GROUP BY region_code, day_label
"""

WEEKDAY_TRIPS = f"""
    SELECT *, concat(region_code, ',', day_label, chr(9), trips, ',', vehicles) AS out_line
    FROM ({WEEKDAY_TOTALS})
"""

LENIENT_WEEKDAY_TRIPS = rf"""
    WITH typed AS (
        SELECT f[1] AS region_code,
               {parse_int32(trimmed("f[3]"))} AS vehicles, {parse_int32(trimmed("f[4]"))} AS trips,
               regexp_extract(f[2], '^[ \t]*(\d+)/[ \t]*(\d+)/[ \t]*(\d+)', ['m', 'd', 'y']) AS p
        FROM (SELECT string_split(line, ',') AS f FROM trip_lines)
    ), dated AS (
        SELECT *, CASE WHEN greatest(len(p.m), len(p.d), len(p.y)) BETWEEN 1 AND 4
            THEN TRY(make_date(p.y::INT, 1, 1) + to_months(p.m::INT - 1) + to_days(p.d::INT - 1))
        END AS rolled
        FROM typed WHERE vehicles IS NOT NULL AND trips IS NOT NULL
    ), totals AS (
        SELECT region_code, coalesce({day_label("rolled")}, '') AS day_label,
               sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
        FROM dated GROUP BY region_code, day_label
    )
    SELECT *, '(' || concat_ws(',', region_code, day_label, trips, vehicles) || ')' AS out_line
    FROM totals
"""

TRIP_REJECTS = f"""
    SELECT line_id, file_name, line, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

RESTATED_TRIP_DAYS = f"""
    WITH delivered AS (
        SELECT region_code, report_date, vehicles, trips, 'delivered' AS origin
        FROM ({VALIDATED_LINES}) WHERE reason IS NULL
        QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY region_code, report_date)
    ), untouched AS (
        SELECT region_code, report_date, vehicles, trips, 'stored' AS origin
        FROM ({COMPLETE_REPORTS}) r ANTI JOIN delivered USING (region_code, report_date)
    )
    SELECT region_code, report_date, count(*) AS report_count,
           sum(vehicles)::BIGINT AS vehicles, sum(trips)::BIGINT AS trips, origin
    FROM (FROM delivered UNION ALL FROM untouched) GROUP BY region_code, report_date, origin
"""

CALENDAR_ROLLUP = f"""
    SELECT CASE grouping(region_code, month_start) WHEN 0 THEN 'region_month' WHEN 1 THEN 'region'
               WHEN 2 THEN 'month' ELSE 'total' END AS grain,
           region_code, month_start, count(*) AS report_count,
           sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles,
           sum(trips) / nullif(sum(vehicles), 0) AS trips_per_vehicle
    FROM ({COMPLETE_REPORTS}) GROUP BY CUBE (region_code, month_start) HAVING count(*) > 0
"""

WEEKDAY_PIVOT = f"""
    WITH sums AS (
        SELECT region_code, isodow(report_date) AS n, {day_label("report_date")} AS day_label,
               sum(trips)::BIGINT AS trips
        FROM ({DAILY_TRIPS}) GROUP BY ALL
    )
    SELECT region_code, max(trips) FILTER (n = 1) AS mon, max(trips) FILTER (n = 2) AS tue,
           max(trips) FILTER (n = 3) AS wed, max(trips) FILTER (n = 4) AS thr,
           max(trips) FILTER (n = 5) AS fri, max(trips) FILTER (n = 6) AS sat,
           max(trips) FILTER (n = 7) AS sun, first(day_label ORDER BY trips DESC, n) AS busiest_day
    FROM sums GROUP BY region_code
"""

TOP_REGIONS_PER_MONTH = f"""
    WITH ranked AS (
        SELECT month_start, region_code, sum(trips) / sum(vehicles) AS trips_per_vehicle,
               (row_number() OVER (PARTITION BY month_start
                   ORDER BY round(trips_per_vehicle, 9) DESC, region_code))::INT AS place
        FROM ({COMPLETE_REPORTS}) GROUP BY month_start, region_code HAVING sum(vehicles) > 0
    )
    SELECT r.month_start, r.place, r.region_code, r.trips_per_vehicle, p.place AS previous_place
    FROM ranked r LEFT JOIN ranked p
        ON p.region_code = r.region_code AND p.month_start + INTERVAL 1 MONTH = r.month_start
    WHERE r.place <= 10
"""

ROLLING_WEEK = f"""
    WITH daily AS ({DAILY_TRIPS})
    SELECT d.region_code, d.report_date, d.trips,
           (sum(e.trips) FILTER (d.report_date - e.report_date < 7))::BIGINT AS week_trips,
           (count(*) FILTER (d.report_date - e.report_date < 7))::INT AS week_days,
           max(e.trips) FILTER (d.report_date - e.report_date = 7) AS week_ago_trips,
           sum(e.trips)::BIGINT AS running_trips
    FROM daily d JOIN daily e ON e.region_code = d.region_code AND e.report_date <= d.report_date
    GROUP BY d.region_code, d.report_date, d.trips
"""

REPORTING_GAPS = """
    SELECT region_code, report_date + 1 AS gap_start, next_date - 1 AS gap_end,
           (next_date - report_date - 1)::INT AS missing_days
    FROM (SELECT *, lead(report_date) OVER (PARTITION BY region_code ORDER BY report_date)
                     AS next_date
          FROM trip_reports WHERE region_code IS NOT NULL AND report_date IS NOT NULL)
    WHERE next_date - report_date > 1
"""

DAILY_ANOMALIES = f"""
    WITH labelled AS (SELECT *, {day_label("report_date")} AS day_label FROM ({DAILY_TRIPS})),
    centres AS (
        SELECT region_code, day_label, median(trips)::DOUBLE AS usual_trips
        FROM labelled GROUP BY region_code, day_label HAVING count(*) >= 8
    ), bands AS (
        SELECT region_code, day_label, usual_trips, median(abs(trips - usual_trips)) AS spread
        FROM labelled JOIN centres USING (region_code, day_label) GROUP BY ALL
    )
    SELECT region_code, report_date, day_label, trips, usual_trips, spread
    FROM labelled JOIN bands USING (region_code, day_label)
    WHERE spread > 0 AND abs(trips - usual_trips) > 5 * spread
"""
