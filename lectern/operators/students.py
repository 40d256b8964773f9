"""Student records: summaries, per-course statistics and records whose lists cannot be aligned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.arrays import array_int_mean, array_to_text


def student_summary(students: DataFrame) -> DataFrame:
    """Name, year, truncated mean of the non-NULL grades (as a double) and the courses as one text."""
    return students.select(
        "student_id",
        "name",
        "year_class",
        array_int_mean("course_grades").cast("double").alias("grade_mean"),
        array_to_text("passed_courses").alias("courses"),
    )


def student_course_stats(students: DataFrame) -> DataFrame:
    """Per course: passes over all students, passes with a grade at the same position, mean grade."""
    pairs = students.select(
        F.posexplode("passed_courses").alias("_pos", "course"),
        F.col("course_grades"),
    ).select("course", F.try_element_at("course_grades", F.col("_pos") + 1).alias("grade"))
    return pairs.groupBy("course").agg(
        F.count(F.lit(1)).alias("n_passed"),
        F.count("grade").alias("n_graded"),
        F.avg("grade").alias("mean_grade"),
    )


def student_record_mismatches(students: DataFrame) -> DataFrame:
    """Students whose course and grade lists are NULL, of different length, or hold a NULL grade."""
    n_courses = F.size("passed_courses")
    n_grades = F.size("course_grades")
    n_null = F.when(
        F.col("course_grades").isNotNull(), F.size(F.filter("course_grades", lambda g: g.isNull()))
    ).otherwise(F.lit(0))
    bad = (
        F.col("passed_courses").isNull()
        | F.col("course_grades").isNull()
        | (n_courses != n_grades)
        | (n_null > 0)
    )
    return students.filter(bad).select(
        "student_id",
        F.when(F.col("passed_courses").isNotNull(), n_courses).cast("int").alias("n_courses"),
        F.when(F.col("course_grades").isNotNull(), n_grades).cast("int").alias("n_grades"),
        n_null.cast("int").alias("n_null_grades"),
    )
