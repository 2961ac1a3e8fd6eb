"""Jobs against plain SQL over the same tables, row by row."""

from collections import Counter

import duckdb
import pytest

from matricula import jobs, schemas
from matricula.operators import analytics, changes, dashboard, listings, validation
from matricula.sources import exports

# Violations of column limits, shared usernames and foreign keys.
CONSTRAINT_VIOLATIONS_SQL = """
WITH limits(t, id, field, value, most) AS (
  SELECT 'categories', category_id, 'name', name, 50 FROM categories
  UNION ALL SELECT 'courses', course_id, 'name', name, 100 FROM courses
  UNION ALL SELECT 'participants', participant_id, unnest(['name','email','phone','address','gender','occupation','username']),
    unnest([name,email,phone,address,gender,occupation,username]), unnest([100,100,15,255,10,100,50]) FROM participants
), names AS (SELECT participant_id, lower(strip_accents(username)) AS k FROM participants WHERE username IS NOT NULL)
SELECT t, id, field || '_too_long' FROM limits WHERE length(value) > most
UNION ALL SELECT t, id, field || '_null' FROM limits WHERE value IS NULL AND field IN ('name', 'email')
UNION ALL SELECT 'participants', participant_id, 'username_duplicate' FROM names WHERE k IN (SELECT k FROM names GROUP BY k HAVING count(*) > 1)
UNION ALL SELECT 'courses', course_id, 'category_unknown' FROM courses c
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories k WHERE k.category_id = c.category_id)
UNION ALL SELECT 'enrollments', enrollment_id, 'course_unknown' FROM enrollments e
  WHERE course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id)
UNION ALL SELECT 'enrollments', enrollment_id, 'participant_unknown' FROM enrollments e
  WHERE participant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM participants p WHERE p.participant_id = e.participant_id)
"""


def plain(value):
    return round(value, 9) if isinstance(value, float) else tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize(("job", "sql"), [
    (jobs.course_by_id, listings.COURSE_BY_ID_SQL),
    (jobs.category_by_id, listings.CATEGORY_BY_ID_SQL),
    (jobs.participant_by_id, listings.PARTICIPANT_BY_ID_SQL),
    (jobs.enrollment_by_id, listings.ENROLLMENT_BY_ID_SQL),
    (jobs.participant_options, listings.PARTICIPANT_OPTIONS_SQL),
    (jobs.course_options, listings.COURSE_OPTIONS_SQL),
    (jobs.category_options, listings.CATEGORY_OPTIONS_SQL),
    (jobs.export_enrollments, exports.EXPORT_ENROLLMENTS_SQL),
    (jobs.export_courses, exports.EXPORT_COURSES_SQL),
    (jobs.report_courses, exports.REPORT_COURSES_SQL),
    (jobs.missing_references, validation.MISSING_REFERENCES_SQL),
    (jobs.constraint_violations, CONSTRAINT_VIOLATIONS_SQL),
    (jobs.delete_enrollments, changes.DELETE_ENROLLMENTS_SQL),
    (jobs.newest_enrollments, listings.NEWEST_ENROLLMENTS_SQL),
    (jobs.distinct_participants_by_category, analytics.DISTINCT_PARTICIPANTS_BY_CATEGORY_SQL),
    (jobs.monthly_enrollments, dashboard.MONTHLY_ENROLLMENTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_rows_equal_sql(spark, tables_dir, job, sql):
    db = duckdb.connect()
    for name in schemas.TABLES:
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    found = Counter(plain(tuple(r)) for r in job(spark, tables_dir).collect())
    assert found == Counter(map(plain, db.execute(sql).fetchall())) and found
