"""Score totals, averages and ranks. Retakes and duplicate rows count as separate scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc

from tidetable.functions.numbers import finite
from tidetable.operators.joins import join_lookup
from tidetable.operators.ranking import (
    descending_rank,
    first_per_group,
    value_distribution,
)
from tidetable.session import materialize, new_temp_path
from tidetable.sinks.exports import write_tables
from tidetable.sources.readers import read_table, register_table
from tidetable.sources.tables import STUDENT_SCORES, Source

# Default filter values for the single-subject and single-student reports.
DEFAULT_SUBJECT = "Physics"
DEFAULT_STUDENT = "Bob"


def with_total_score(scores: DataFrame) -> DataFrame:
    """Add ``total_score`` (class plus test score); null if either is null, NaN or infinite."""
    total = finite(col("class_score")) + finite(col("test_score"))
    return scores.withColumn("total_score", total)


def read_total_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read the student scores and add ``total_score``."""
    return with_total_score(read_table(spark, source, STUDENT_SCORES))


def get_subject_totals(totals: DataFrame, subject: str) -> DataFrame:
    """Return the students' total scores in the given subject."""
    return totals.where(col("subject") == subject).select("student", "total_score")


def get_student_totals(totals: DataFrame, student: str) -> DataFrame:
    """Return the given student's total scores by subject."""
    return totals.where(col("student") == student).select("subject", "total_score")


def compute_student_averages(totals: DataFrame) -> DataFrame:
    """Return the count and average of each student's non-null total scores."""
    return totals.groupBy("student").agg(
        count("total_score").alias("score_count"),
        avg("total_score").alias("avg_total_score"),
    )


def top_students(totals: DataFrame) -> DataFrame:
    """Return each subject's top student and their total score, breaking ties by name."""
    valid_scores = totals.select("subject", "student", "total_score").dropna(
        subset="total_score"
    )
    sort_order = [desc("total_score"), asc_nulls_last("student")]
    return first_per_group(valid_scores, ["subject"], sort_order)


def physics_totals(
    spark: SparkSession, source: Source, *, subject: str = DEFAULT_SUBJECT
) -> DataFrame:
    """Return every student's total score in one subject (Physics by default)."""
    return get_subject_totals(read_total_scores(spark, source), subject)


def student_transcript(
    spark: SparkSession, source: Source, *, student: str = DEFAULT_STUDENT
) -> DataFrame:
    """Return one student's total score in each subject."""
    return get_student_totals(read_total_scores(spark, source), student)


def student_average_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Average each student's total scores across subjects."""
    return compute_student_averages(read_total_scores(spark, source))


def student_score_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    subject: str = DEFAULT_SUBJECT,
) -> DataFrame:
    """Compute total scores, student averages and the top student in each subject.

    Writes ``top_students``, ``totals``, ``student_averages`` and ``subject_totals`` (filtered to
    ``subject``). Returns ``top_students``.
    """
    output = output or new_temp_path(spark, "student_score_report")
    totals = read_total_scores(spark, source)
    tables = {
        "top_students": top_students(totals),
        "totals": totals,
        "student_averages": compute_student_averages(totals),
        "subject_totals": get_subject_totals(totals, subject),
    }
    return write_tables(output, tables)["top_students"]


def subject_score_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    student: str = DEFAULT_STUDENT,
) -> DataFrame:
    """Compute the average, min and max total score per subject, and one student's transcript.

    Registers the ``student_scores`` table, then writes ``subjects`` and ``transcript`` (filtered
    to ``student``). Returns ``subjects``.
    """
    output = output or new_temp_path(spark, "subject_score_summary")
    totals = with_total_score(register_table(spark, source, STUDENT_SCORES))
    subject_stats = totals.groupBy("subject").agg(
        avg("total_score").alias("avg_total_score"),
        F.min("total_score").alias("min_total_score"),
        F.max("total_score").alias("max_total_score"),
    )
    tables = {
        "subjects": subject_stats,
        "transcript": get_student_totals(totals, student),
    }
    return write_tables(output, tables)["subjects"]


def subject_score_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each score within its subject and add the subject average.

    There are few subjects, each with many rows, so ranks are computed on the distinct totals and
    joined back to avoid sorting an entire subject in a single task.
    """
    totals = read_total_scores(spark, source).dropna(subset="total_score")
    ranks = value_distribution(totals, ["subject"], "total_score").select(
        "subject",
        "total_score",
        descending_rank().alias("score_rank"),
        col("group_mean").alias("subject_avg"),
    )
    scores = totals.select("student", "subject", "total_score")
    return join_lookup(
        scores, materialize(ranks), ["subject", "total_score"], null_safe=True
    )
