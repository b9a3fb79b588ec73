"""Score estimation: difficulty-adjusted averages and imputation of missing test scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from tidetable.functions.numbers import finite
from tidetable.operators.effects import estimate_group_effects
from tidetable.operators.joins import join_lookup
from tidetable.plans.scores.reports import read_total_scores
from tidetable.session import materialize
from tidetable.sources.readers import read_table
from tidetable.sources.tables import STUDENT_SCORES, Source


def student_adjusted_averages(
    spark: SparkSession, source: Source, *, iterations: int = 10
) -> DataFrame:
    """Adjust student averages for subject difficulty so that they are comparable.

    Each iteration estimates student effects given the subject effects (``ease``), then subject
    effects given the student effects. ``adjusted_avg`` is the student effect from the final
    iteration, which uses the subject effects from the previous iteration.
    """
    scores = (
        read_total_scores(spark, source)
        .select("student", "subject", "total_score")
        .dropna()
    )
    subject_effects = estimate_group_effects(
        scores.toDF("member", "group", "value"), iterations - 1
    )
    return (
        join_lookup(scores, subject_effects.toDF("subject", "ease"), ["subject"])
        .groupBy("student")
        .agg(
            count("*").alias("score_count"),
            avg("total_score").alias("plain_avg"),
            avg(col("total_score") - col("ease")).alias("adjusted_avg"),
        )
    )


def missing_test_score_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing test scores from class scores using a linear regression per subject.

    If a subject's complete rows have fewer than two distinct class scores, no model can be fitted
    and its estimates are null.
    """
    class_score = col("class_score")
    test_score = col("test_score")
    scores = (
        read_table(spark, source, STUDENT_SCORES)
        .withColumn("test_score", finite(test_score))
        .where(finite(class_score).isNotNull())
    )
    has_variance = F.min(class_score) < F.max(class_score)
    models = (
        scores.where(test_score.isNotNull())
        .groupBy("subject")
        .agg(
            count("*").alias("training_rows"),
            when(has_variance, regr_slope(test_score, class_score)).alias("slope"),
            regr_intercept(test_score, class_score).alias("intercept"),
        )
    )
    rows_to_impute = scores.where(test_score.isNull())
    return join_lookup(
        rows_to_impute, materialize(models), ["subject"], "left", null_safe=True
    ).select(
        "student",
        "subject",
        class_score,
        coalesce("training_rows", lit(0)).alias("training_rows"),
        (col("intercept") + col("slope") * class_score).alias("estimated_test_score"),
    )
