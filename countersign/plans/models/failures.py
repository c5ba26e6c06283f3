"""Check failure prediction, used to prioritize high-risk tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs, literal
from countersign.operators.history import CHECK_KEY, past_checks
from countersign.operators.manifest import TABLE_KEY
from countersign.operators.ordered import with_preceding_aggregates
from countersign.sources.estate import Dataset
from countersign.stores.scratch import materialize

# Weight of the prior, in checks, that shrinks a table's failure rate towards the global rate.
TABLE_PRIOR_WEIGHT = 12


def with_prior_state(checks: DataFrame) -> DataFrame:
    """Return each check's label and prior ``state``, the result of the table's previous count comparison.

    Checks with a missing count carry no information about the replica, so they do not change the state.
    """
    checks = checks.selectExpr(
        *CHECK_KEY, "failed", "source_count - target_count IS NOT NULL AS counted"
    )
    max_exprs = {"last_counted": "IF(counted, struct(job_started_at, failed), NULL)"}
    return with_preceding_aggregates(
        checks, TABLE_KEY, "job_started_at", maxima=max_exprs
    ).selectExpr(
        *CHECK_KEY,
        "failed",
        """CASE
            WHEN last_counted IS NULL THEN 'NEW'
            WHEN last_counted.failed THEN 'DIFFERED'
            ELSE 'AGREED'
        END AS state""",
    )


def predict_failures(
    training_checks: DataFrame, scoring_checks: DataFrame
) -> DataFrame:
    """Estimate ``failure_chance`` for ``scoring_checks`` from per-state failure rates in ``training_checks``.

    The model is a Markov chain per table, which distinguishes flaky tables from those with long
    outages. Rates are smoothed towards the global rates when a table has little history.
    """
    group_key = [*TABLE_KEY, "state"]
    by_table = training_checks.groupBy(group_key).agg(
        *parse_exprs("count(*) AS checks", "count_if(failed) AS failures")
    )
    # Materialize so Spark knows the size and can either broadcast the rates or split skewed partitions.
    by_table = materialize(by_table, "failure-rates")
    by_state = by_table.groupBy("state").agg(
        *parse_exprs("(sum(failures) + 0.5D) / (sum(checks) + 1) AS shared_rate")
    )
    probability_expr = f"""(coalesce(failures, 0) + {TABLE_PRIOR_WEIGHT} * coalesce(shared_rate, 0.5D))
                 / (coalesce(checks, 0) + {TABLE_PRIOR_WEIGHT})"""
    return (
        scoring_checks.join(by_table, group_key, "left")
        .join(
            by_state.hint("broadcast"), "state", "left"
        )  # At most three rows, one per state.
        .selectExpr(*CHECK_KEY, "failed", f"{probability_expr} AS failure_chance")
    )


def predict_check_failure(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Train on checks before ``learn_before`` and return predictions and actual outcomes for the rest."""
    checks = with_prior_state(
        past_checks(Dataset(spark, data_dir).table("recon_audit"))
    )
    is_training = f"job_started_at < {literal(learn_before)}"
    return predict_failures(
        checks.filter(is_training), checks.filter(f"NOT ({is_training})")
    )
