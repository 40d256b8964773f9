"""Queries over the ``students`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import students as st
from lectern.session import read_table


def students(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "students").select(
        "student_id", "name", "year_class", "passed_courses", "course_grades"
    )


STUDENT_SUMMARY_SQL = """
SELECT student_id, name, year_class,
       CASE WHEN len(list_filter(course_grades, lambda g: g IS NOT NULL)) > 0
            THEN CAST(floor(CAST(list_sum(list_filter(course_grades, lambda g: g IS NOT NULL)) AS DOUBLE)
                            / len(list_filter(course_grades, lambda g: g IS NOT NULL))) AS DOUBLE) END AS grade_mean,
       array_to_string(passed_courses, ', ') AS courses
FROM students
"""


def student_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: name, year, truncated grade mean and the passed courses as one text."""
    return st.student_summary(students(spark, folder))


STUDENT_COURSE_STATS_SQL = """
WITH p AS (
  SELECT unnest(passed_courses) AS course, generate_subscripts(passed_courses, 1) AS pos, course_grades
  FROM students WHERE passed_courses IS NOT NULL)
SELECT course, count(*) AS n_passed, count(course_grades[pos]) AS n_graded, avg(course_grades[pos]) AS mean_grade
FROM p GROUP BY course
"""


def student_course_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per course: passes, passes with an aligned grade, and the mean aligned grade."""
    return st.student_course_stats(students(spark, folder))


STUDENT_RECORD_MISMATCHES_SQL = """
SELECT student_id, CAST(len(passed_courses) AS INT) AS n_courses, CAST(len(course_grades) AS INT) AS n_grades,
       CAST(COALESCE(len(list_filter(course_grades, lambda g: g IS NULL)), 0) AS INT) AS n_null_grades
FROM students
WHERE passed_courses IS NULL OR course_grades IS NULL OR len(passed_courses) <> len(course_grades)
   OR len(list_filter(course_grades, lambda g: g IS NULL)) > 0
"""


def student_record_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose course and grade lists cannot be aligned."""
    return st.student_record_mismatches(students(spark, folder))
