"""Reference SQL (DuckDB) for the calendar jobs: a day-by-day search instead of offset matching."""

# Korean holiday dates, the forecast days, and each day's adjusted business day.
BUSINESS_DAY_CTES = """
WITH hol AS (
    SELECT DISTINCT holiday FROM holiday_calendar WHERE country = 'KR'
), shifted AS (
    SELECT day, CASE isodow(day) WHEN 6 THEN day - 1 WHEN 7 THEN day + 1 ELSE day END AS d FROM days
), probe AS (
    SELECT s.day, s.d, CAST(s.d + o.k AS DATE) AS c, o.k,
           isodow(CAST(s.d + o.k AS DATE)) <= 5 AND NOT EXISTS (
               SELECT 1 FROM hol WHERE hol.holiday = CAST(s.d + o.k AS DATE)) AS business
    FROM shifted s CROSS JOIN (SELECT CAST(unnest(range(-14, 5)) AS INTEGER) AS k) o
), adjusted AS (
    SELECT day,
           CASE WHEN bool_or(k = 0 AND business) THEN any_value(d)
                WHEN min(k) FILTER (WHERE k > 0 AND k <= 5 - isodow(d) AND business) IS NOT NULL
                    THEN CAST(any_value(d) + min(k) FILTER (WHERE k > 0 AND k <= 5 - isodow(d) AND business) AS DATE)
                WHEN max(k) FILTER (WHERE k < 0 AND business) IS NOT NULL
                    THEN CAST(any_value(d) + max(k) FILTER (WHERE k < 0 AND business) AS DATE)
           END AS adjusted
    FROM probe GROUP BY day
)
"""

FORECAST_DAYS = "WITH days AS (SELECT DISTINCT CAST(time_stamp AS DATE) AS day FROM load_forecast), "

HOLIDAY_DATES_SQL = """
SELECT DISTINCT holiday FROM holiday_calendar WHERE country = 'KR'
"""

WEEKEND_SHIFT_SQL = """
SELECT day, CASE isodow(day) WHEN 6 THEN CAST(day - 1 AS DATE) WHEN 7 THEN CAST(day + 1 AS DATE) ELSE day END
       AS shifted
FROM (SELECT DISTINCT CAST(time_stamp AS DATE) AS day FROM load_forecast)
"""

BUSINESS_DAY_ADJUST_SQL = FORECAST_DAYS + BUSINESS_DAY_CTES.replace("WITH hol AS", "hol AS", 1) + """
SELECT day, adjusted FROM adjusted
"""

BUSINESS_DAY_TABLE_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(make_date(min(year(holiday)), 1, 1), make_date(max(year(holiday)), 12, 31),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM holiday_calendar WHERE country = 'KR'
), """ + BUSINESS_DAY_CTES.replace("WITH hol AS", "hol AS", 1) + """
SELECT a.day, CAST(isodow(a.day) AS INTEGER) AS weekday, a.day IN (SELECT holiday FROM hol) AS is_holiday, a.adjusted
FROM adjusted a
"""
