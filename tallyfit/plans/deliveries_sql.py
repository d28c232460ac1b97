"""What some jobs in ``deliveries`` return, stated plainly in DuckDB SQL. Tests compare the two."""

from tallyfit.plans.ratings_sql import VALID_RATINGS_CTE


def number(text: str) -> str:
    """Finite decimal text as a double, else null."""
    digits = rf"regexp_extract({text}, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)"
    return f"if(isfinite(try_cast({digits} AS double)), try_cast({digits} AS double), NULL)"


def parse_integer_sql(text: str) -> str:
    """Digits that fit 64 bits as a bigint, else null."""
    return (
        rf"try_cast(regexp_extract({text}, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS bigint)"
    )


RATING_LINES_CTE = rf"""
texts AS (
    SELECT line_id, regexp_replace(decode(line_bytes, 'replace'), '\r$', '') AS text
    FROM file_lines WHERE feed = 'ratings' AND file_name = 'u.data'
),
fields AS (
    SELECT line_id, [if(part IN ('', 'NA', 'NaN'), NULL, part) FOR part IN string_split(text, chr(9))] AS field
    FROM texts WHERE text <> ''
),
typed AS (
    SELECT line_id, field, {parse_integer_sql("field[1]")} AS user_id, {parse_integer_sql("field[2]")} AS movie_id,
           {number("field[3]")} AS rating, {parse_integer_sql("field[4]")} AS rated_epoch
    FROM fields
),
lines AS (
    SELECT *, CASE WHEN len(field) > 4 OR list_count(field) > list_count([user_id, movie_id, rating, rated_epoch])
                   THEN 'malformed'
                   WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'incomplete'
                   WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range' ELSE 'ok' END AS status
    FROM typed
)"""

LOCATE_INPUT_FILES = """
WITH folders AS (
    SELECT feed, folder, count(DISTINCT file_name) AS n_files,
           min(file_name) FILTER (CASE feed WHEN 'ratings' THEN file_name = 'u.data'
                                            WHEN 'movies' THEN file_name = 'u.item'
                                            WHEN 'shoppers' THEN file_name = 'Mall_Customers.csv'
                                            WHEN 'students' THEN ends_with(file_name, '.csv') END) AS wanted
    FROM file_lines GROUP BY ALL
)
SELECT feed, folder, wanted AS file_name, wanted IS NOT NULL AS is_found, n_files,
       (SELECT count(*) FROM file_lines l WHERE l.feed = f.feed AND l.folder = f.folder AND l.file_name = wanted)
       AS n_lines
FROM folders f"""

LOAD_RATING_FILES = f"""
WITH {RATING_LINES_CTE}
SELECT line_id, if(status = 'malformed', NULL, COLUMNS(['user_id', 'movie_id', 'rating', 'rated_epoch'])), status
FROM lines"""

MERGE_RATING_FILES = f"""
WITH {VALID_RATINGS_CTE}, {RATING_LINES_CTE},
merged AS (
    SELECT user_id, movie_id, rating, false AS is_new FROM valid
    UNION ALL SELECT user_id, movie_id, rating, true FROM lines WHERE status = 'ok'
)
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_ratings,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change_kind
FROM merged GROUP BY user_id, movie_id"""
