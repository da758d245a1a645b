"""The cleaning rules written as DuckDB SQL expressions.

They build the check SQL kept beside each job, which the tests run in
DuckDB over the same tables to check the Spark results.  Each helper takes
an SQL expression and returns an SQL expression.  Timestamps in check SQL
results are plain UTC wall-clock values (DuckDB TIMESTAMP), the way a
UTC-session Spark timestamp reads.
"""

from __future__ import annotations

WEEK = "MTWRFSU"


def strip(x: str) -> str:
    """Remove characters up to U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def compact(x: str) -> str:
    """Delete space, tab, LF, VT, FF and CR everywhere."""
    return rf"regexp_replace({x}, '[ \t\n\v\f\r]', '', 'g')"


def building(x: str) -> str:
    return rf"regexp_extract({x}, '^[^ \t\n\v\f\r]*', 0)"


def count(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def located(x: str) -> str:
    return (f"({x} IS NOT NULL AND NOT starts_with(lower({x}), 'arr') "
            f"AND lower({x}) NOT IN ('unknwn', 'unknown'))")


def dept_located(x: str) -> str:
    return (f"({x} IS NOT NULL AND NOT contains(lower({x}), 'arr') "
            f"AND lower({x}) NOT IN ('unknwn', 'unknown'))")


def scheduled(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT starts_with(lower({x}), 'unk') AND lower({x}) <> 'arr')"


def day_code(d: str) -> str:
    s = f"(strpos('{WEEK}', substr({d}, 1, 1)) - 1)"
    e = f"(strpos('{WEEK}', substr({d}, 3, 1)) - 1)"
    return (f"(CASE WHEN {d} IS NULL THEN NULL "
            f"WHEN contains({d}, 'h') OR contains({d}, 'H') THEN "
            f"CASE WHEN length({d}) >= 2 THEN {strip(f'left({d}, length({d}) - 2) || ' + repr('R'))} END "
            f"WHEN contains({d}, '-') THEN "
            f"CASE WHEN length({d}) >= 3 AND {s} >= 0 AND {e} >= {s} - 1 "
            f"THEN substr('{WEEK}', {s} + 1, {e} - {s} + 1) END "
            f"ELSE {strip(d)} END)")


def chars(x: str) -> str:
    """The characters of a string as a list ('' gives [])."""
    return f"regexp_extract_all({x}, '(?s).')"


def day_set(d: str) -> str:
    """Sorted distinct days of a meeting pattern."""
    return f"list_sort(list_distinct({chars(day_code(d))}))"


def room_name(x: str) -> str:
    return rf"trim(regexp_replace({x}, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def minute(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '([01][0-9]|2[0-3])[0-5][0-9]') "
            f"THEN CAST(left({t}, 2) AS INTEGER) * 60 + CAST(right({t}, 2) AS INTEGER) END)")


def week_position(d: str) -> str:
    return f"(CASE WHEN strpos('{WEEK}', {d}) > 0 THEN strpos('{WEEK}', {d}) ELSE 8 END)"


def fields(line: str) -> str:
    """Fields of an export line after trailing commas are removed."""
    return f"string_split(regexp_replace({line}, ',+$', ''), ',')"


def field_count(line: str) -> str:
    return f"CAST(len({fields(line)}) AS INTEGER)"


# Located class sections with counts converted and semester / course kept raw.
TYPED_SECTIONS = (
    "SELECT section_id, semester, location, days, course, "
    f"{count('enrolled')} AS enrolled, {count('capacity')} AS capacity FROM class_sections")


def class_records(lines_table: str = "class_lines", extra: str = "") -> str:
    """SELECT of nine-field class lines as records."""
    f = "f"
    return (f"SELECT line_id{extra}, {f}[2] AS semester, {f}[3] AS location, {f}[4] AS days, "
            f"{f}[7] AS course, {count(f + '[8]')} AS enrolled, {count(f + '[9]')} AS capacity "
            f"FROM (SELECT *, {fields('line')} AS f FROM {lines_table}) WHERE len(f) = 9")


def department_records(lines_table: str = "department_lines", extra: str = "") -> str:
    """SELECT of eleven-field department lines as records."""
    return (f"SELECT line_id{extra}, f[4] AS semester, f[5] AS department, f[6] AS location "
            f"FROM (SELECT *, {fields('line')} AS f FROM {lines_table}) WHERE len(f) = 11")


def meeting_records(lines: str, width: int, positions: list[int], keep: str) -> str:
    """SELECT of when and where lines of ``width`` fields meet; ``positions``
    (from 1) are those of semester, location, days, start and end."""
    names = ["semester", "location", "days", "start_time", "end_time"]
    columns = ", ".join(f"f[{at}] AS {name}" for at, name in zip(positions, names))
    return f"SELECT {keep}, {columns} FROM (SELECT *, {fields('line')} AS f FROM ({lines})) WHERE len(f) = {width}"


def course_totals(records: str) -> str:
    """(semester, course, total_enrolled) over a records subquery."""
    return (f"SELECT {compact('semester')} AS semester, {compact('course')} AS course, "
            f"CAST(sum(enrolled) AS BIGINT) AS total_enrolled FROM ({records}) "
            f"WHERE {located('location')} AND semester IS NOT NULL AND course IS NOT NULL "
            f"AND enrolled IS NOT NULL GROUP BY 1, 2")


def meetings(records: str, keep: str = "semester, location") -> str:
    """One row per meeting day of located, scheduled records."""
    return (f"SELECT {keep}, unnest({chars('code')}) AS day FROM ("
            f"SELECT *, {day_code('days')} AS code FROM ({records}) "
            f"WHERE {located('location')} AND {scheduled('days')}) WHERE code IS NOT NULL")


def placed_sections(rows: str, keep: str) -> str:
    """Located, scheduled rows that meet in a room at a usable time."""
    return (f"SELECT * FROM (SELECT {keep}, {compact('semester')} AS semester, {room_name('location')} AS room, "
            f"{day_set('days')} AS days, {minute('start_time')} AS start_minute, {minute('end_time')} AS end_minute "
            f"FROM ({rows}) WHERE {located('location')} AND {scheduled('days')}) "
            "WHERE contains(room, ' ') AND end_minute > start_minute")


def building_days(records: str) -> str:
    return (f"SELECT semester, building, list(day ORDER BY {week_position('day')}, day) AS day_set, "
            f"CAST(count(*) AS BIGINT) AS day_count FROM ("
            f"SELECT DISTINCT semester, {building('location')} AS building, day "
            f"FROM ({meetings(records)}) WHERE semester IS NOT NULL) GROUP BY 1, 2")


def capacity_totals(records: str) -> str:
    return (f"SELECT semester, building, CAST(sum(capacity) AS BIGINT) AS total_capacity FROM ("
            f"SELECT {compact('semester')} AS semester, {building('location')} AS building, capacity "
            f"FROM ({records}) WHERE {located('location')}) "
            f"WHERE semester IS NOT NULL AND building IS NOT NULL AND capacity IS NOT NULL GROUP BY 1, 2")


def weekday_counts(records: str) -> str:
    return (f"SELECT semester, day, CAST(count(*) AS BIGINT) AS meetings "
            f"FROM ({meetings(records, 'semester')}) WHERE semester IS NOT NULL GROUP BY 1, 2")


def department_rooms_input(dept_rows: str) -> str:
    return (f"SELECT semester, department, room FROM ("
            f"SELECT {compact('semester')} AS semester, {compact('department')} AS department, "
            f"{strip('location')} AS room FROM ({dept_rows}) WHERE {dept_located('location')}) "
            f"WHERE semester IS NOT NULL AND department IS NOT NULL AND room <> ''")


def department_rooms(dept_rows: str) -> str:
    return (f"SELECT semester, department, list(DISTINCT room ORDER BY room) AS room_set, "
            f"CAST(count(DISTINCT room) AS BIGINT) AS room_count "
            f"FROM ({department_rooms_input(dept_rows)}) GROUP BY 1, 2")


def most_popular(totals: str) -> str:
    return (f"SELECT semester, CASE WHEN total_enrolled > 0 THEN course ELSE '' END AS course, "
            f"CAST(CASE WHEN total_enrolled > 0 THEN total_enrolled ELSE 0 END AS BIGINT) AS total_enrolled "
            f"FROM (SELECT *, row_number() OVER (PARTITION BY semester "
            f"ORDER BY total_enrolled DESC, course ASC) AS rn FROM ({totals})) WHERE rn = 1")


def busiest(building_days_sql: str) -> str:
    return (f"SELECT semester, building, day_count FROM (SELECT *, max(day_count) OVER "
            f"(PARTITION BY semester) AS best FROM ({building_days_sql})) WHERE day_count = best")


def fewest(room_counts: str) -> str:
    return (f"SELECT semester, department, room_count FROM (SELECT *, min(room_count) OVER "
            f"(PARTITION BY semester) AS best FROM ({room_counts})) WHERE room_count = best")


def in_band(totals: str, low: int = 100, high: int = 150) -> str:
    return (f"SELECT semester, CAST(count(*) FILTER (WHERE total_capacity > {low} "
            f"AND total_capacity < {high}) AS BIGINT) AS building_count FROM ({totals}) GROUP BY 1")


def top_weekdays(counts: str, k: int = 3) -> str:
    return (f"SELECT semester, CAST(rk AS BIGINT) AS rank, day, meetings FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY semester ORDER BY meetings DESC, "
            f"{week_position('day')}, day) AS rk FROM ({counts})) WHERE rk <= {k}")
