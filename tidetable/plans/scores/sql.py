"""DuckDB reference queries for the score jobs. Tests compare each job's output with its query."""

_TOTAL_SCORES = """(
    SELECT student, subject,
           CASE WHEN isfinite(class_score) AND isfinite(test_score)
                THEN class_score + test_score END AS total_score
    FROM student_scores
)"""

PHYSICS_TOTALS = (
    f"SELECT student, total_score FROM {_TOTAL_SCORES} WHERE subject = 'Physics'"
)

STUDENT_TRANSCRIPT = (
    f"SELECT subject, total_score FROM {_TOTAL_SCORES} WHERE student = 'Bob'"
)

STUDENT_AVERAGE_SCORES = f"""
    SELECT student, count(total_score) AS score_count, avg(total_score) AS avg_total_score
    FROM {_TOTAL_SCORES} GROUP BY ALL
"""

STUDENT_SCORE_REPORT = f"""
    SELECT subject, student, total_score FROM {_TOTAL_SCORES} WHERE total_score IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY subject ORDER BY total_score DESC, student NULLS LAST
    )
"""

SUBJECT_SCORE_SUMMARY = f"""
    SELECT subject, avg(total_score) AS avg_total_score, min(total_score) AS min_total_score,
           max(total_score) AS max_total_score
    FROM {_TOTAL_SCORES} GROUP BY ALL
"""

SUBJECT_SCORE_RANKS = f"""
    SELECT *, rank() OVER (PARTITION BY subject ORDER BY total_score DESC) AS score_rank,
           avg(total_score) OVER (PARTITION BY subject) AS subject_avg
    FROM {_TOTAL_SCORES} WHERE total_score IS NOT NULL
"""

_ITERATIONS = "".join(f""",
    level_{i} AS MATERIALIZED (
        SELECT student, avg(total_score - ease) AS level
        FROM used JOIN ease_{i - 1} USING (subject) GROUP BY ALL
    ), ease_{i} AS MATERIALIZED (
        SELECT subject, avg(total_score - level) AS ease
        FROM used JOIN level_{i} USING (student) GROUP BY ALL
    )""" for i in range(1, 11))

STUDENT_ADJUSTED_AVERAGES = f"""
    WITH used AS MATERIALIZED (SELECT * FROM {_TOTAL_SCORES} WHERE COLUMNS(*) IS NOT NULL),
    ease_0 AS (SELECT DISTINCT subject, 0 AS ease FROM used){_ITERATIONS}
    SELECT student, count(*) AS score_count, avg(total_score) AS plain_avg,
           min(level) AS adjusted_avg
    FROM used JOIN level_10 USING (student) GROUP BY ALL
"""

MISSING_TEST_SCORE_ESTIMATES = """
    WITH lines AS (
        SELECT subject, count(*) AS n, count(DISTINCT class_score) AS spread,
               regr_slope(test_score, class_score) AS slope,
               regr_intercept(test_score, class_score) AS intercept
        FROM student_scores WHERE isfinite(class_score) AND isfinite(test_score) GROUP BY ALL
    )
    SELECT student, s.subject, class_score, coalesce(n, 0) AS training_rows,
           CASE WHEN spread > 1 THEN intercept + slope * class_score END AS estimated_test_score
    FROM student_scores s LEFT JOIN lines ON s.subject IS NOT DISTINCT FROM lines.subject
    WHERE isfinite(class_score) AND NOT coalesce(isfinite(test_score), false)
"""
