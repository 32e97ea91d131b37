"""DuckDB SQL stating what the people jobs return, used as independent checks."""

_AGE = """(year(DATE '2025-01-01') - year(date_of_birth)
          - CASE WHEN '01-01' < strftime(date_of_birth, '%m-%d') THEN 1 ELSE 0 END)"""

CLEAN_PEOPLE_SQL = f"""
SELECT person_id, first_name, last_name, job_title, salary, CAST({_AGE} AS INTEGER) AS age,
       CASE WHEN {_AGE} < 18 THEN 'Child' WHEN {_AGE} <= 60 THEN 'Adult' ELSE 'Senior' END
         AS age_band
FROM people
WHERE date_of_birth IS NOT NULL AND salary IS NOT NULL AND job_title IS NOT NULL AND salary > 0
"""

PEOPLE_OVER_AGE_SQL = f"""
SELECT person_id, first_name, last_name, date_of_birth, CAST({_AGE} AS INTEGER) AS age
FROM people WHERE date_of_birth IS NOT NULL AND {_AGE} > 50
"""

PEOPLE_AGE_BANDS_SQL = f"""
SELECT person_id, CAST({_AGE} AS INTEGER) AS age,
       CASE WHEN date_of_birth IS NULL THEN 'Unknown' WHEN {_AGE} < 18 THEN 'Child'
            WHEN {_AGE} <= 60 THEN 'Adult' ELSE 'Senior' END AS age_band
FROM people
"""

SHARED_BIRTHDAYS_SQL = """
SELECT date_of_birth, count(*) AS cnt,
       list_sort(list(first_name || ' ' || last_name) FILTER (WHERE first_name || ' ' || last_name IS NOT NULL)) AS names
FROM people WHERE date_of_birth IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

PEOPLE_PER_JOB_SQL = "SELECT job_title, count(*) AS people FROM people GROUP BY 1"

MEAN_SALARY_BY_JOB_SQL = """
SELECT job_title, avg(salary) AS avg_salary, count(*) AS people FROM people GROUP BY 1
"""

LOWEST_SALARIES_SQL = """
SELECT person_id, first_name, last_name, salary FROM people WHERE salary IS NOT NULL
ORDER BY salary, person_id LIMIT 5
"""

SALARY_HISTOGRAM_SQL = """
WITH s AS (SELECT min(salary) AS lo, max(salary) AS hi FROM people),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 21) t(b)),
c AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((salary - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin,
         count(*) AS n
  FROM people, s WHERE salary IS NOT NULL GROUP BY 1
)
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 20 AS bin_start,
       lo + bins.bin * (hi - lo) / 20 AS bin_end, coalesce(n, 0) AS count
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
"""

PEOPLE_PROFILE_SQL = """
SELECT 'person_id' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(person_id) AS count, count(*) - count(person_id) AS null_count,
       avg(person_id) AS mean, stddev_samp(person_id) AS std, min(person_id)::DOUBLE AS min,
       quantile_cont(person_id, 0.25) AS q25, quantile_cont(person_id, 0.5) AS q50,
       quantile_cont(person_id, 0.75) AS q75, max(person_id)::DOUBLE AS max FROM people
UNION ALL
SELECT 'salary', 'double', count(*), count(salary), count(*) - count(salary), avg(salary),
       stddev_samp(salary), min(salary), quantile_cont(salary, 0.25),
       quantile_cont(salary, 0.5), quantile_cont(salary, 0.75), max(salary) FROM people
UNION ALL
SELECT c, t, (SELECT count(*) FROM people), n, (SELECT count(*) FROM people) - n,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (VALUES ('user_id', 'string', (SELECT count(user_id) FROM people)),
             ('first_name', 'string', (SELECT count(first_name) FROM people)),
             ('last_name', 'string', (SELECT count(last_name) FROM people)),
             ('sex', 'string', (SELECT count(sex) FROM people)),
             ('email', 'string', (SELECT count(email) FROM people)),
             ('phone', 'string', (SELECT count(phone) FROM people)),
             ('date_of_birth', 'date', (SELECT count(date_of_birth) FROM people)),
             ('job_title', 'string', (SELECT count(job_title) FROM people))) v(c, t, n)
"""
