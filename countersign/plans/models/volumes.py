"""Daily row volume forecasting and anomaly detection. A stalled source still passes every count check.

Rows are first aggregated to daily counts. The models are then fitted with window functions over each
daily time series, whose length depends on the arguments rather than on the data volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs, literal
from countersign.functions.scopes import DateWindow
from countersign.operators.counts import count_rows_by_day
from countersign.operators.manifest import TABLE_KEY, HAS_AUDIT_FIELD, load_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset

# Daily counts are clipped at the day-of-week median plus this many Poisson standard deviations.
SPIKE_THRESHOLD_STDDEVS = 4
# Weight of the prior, in days, that shrinks a day-of-week level towards the workday or weekend mean.
WEEKDAY_PRIOR_DAYS = 8
# Prior scale of the daily growth rate. Keeps the fitted growth near zero for low-volume series.
TYPICAL_GROWTH_RATE = 0.005

# Scale factor from median absolute deviation to standard deviation.
MAD_TO_STDDEV = 1.4826


def forecast_volumes(volumes: DataFrame, training_dates: DateWindow) -> DataFrame:
    """Add ``forecast_rows`` to gap-filled time series of ``task_name``, ``day`` and ``actual_rows``.

    The forecast is a day-of-week level multiplied by a linear trend. Both are fitted only on
    ``training_dates``, after clipping spikes caused by bulk updates.
    """
    weekday_window = "OVER (PARTITION BY task_name, weekday(day))"
    day_type_window = "OVER (PARTITION BY task_name, weekday(day) >= 5)"
    # Sum in date order to make the floating-point result deterministic.
    series_window = """OVER (PARTITION BY task_name ORDER BY day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    midpoint = (training_dates.upper - training_dates.lower).days / 2
    is_training = f"day BETWEEN {literal(training_dates.lower)} AND {literal(training_dates.upper)}"
    clip_limit = f"ceil(usual + {SPIKE_THRESHOLD_STDDEVS} * sqrt(usual + 1))"
    prior_level = (
        f"coalesce(avg(clipped) {day_type_window}, avg(clipped) {series_window})"
    )
    return (
        volumes.repartition("task_name")
        .selectExpr(
            "*",
            f"datediff(day, {literal(training_dates.lower)}) - {literal(midpoint)} AS age",
            f"median(IF({is_training}, actual_rows, NULL)) {weekday_window} AS usual",
        )
        .selectExpr(
            "*", f"IF({is_training}, least(actual_rows, {clip_limit}), NULL) AS clipped"
        )
        .selectExpr(
            "*",
            f"""(coalesce(sum(clipped) {weekday_window}, 0) + {WEEKDAY_PRIOR_DAYS} * {prior_level})
                / (count(clipped) {weekday_window} + {WEEKDAY_PRIOR_DAYS}) AS level""",
        )
        .selectExpr(
            "*",
            f"""sum(age * (clipped - level)) {series_window}
                / (sum(IF({is_training}, age * age * level, 0)) {series_window} + {literal(TYPICAL_GROWTH_RATE**-2)})
                AS growth""",
        )
        .selectExpr(
            *volumes.columns,
            "greatest(level * (1 + growth * age), 0D) AS forecast_rows",
        )
    )


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-01-01",
    last_date: str = "2024-02-29",
    horizon_days: int = 14,
) -> DataFrame:
    """Fit each project's daily source volume between two dates and forecast the next ``horizon_days``.

    ``actual_rows`` far below the forecast suggests that the source has stalled.
    """
    training_dates = DateWindow.parse(first_date, last_date)
    all_dates = DateWindow(
        training_dates.lower, training_dates.upper + timedelta(days=horizon_days)
    )
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    counts = (
        ManifestRowJoiner(manifest, dataset.rows, dates=all_dates)
        .source("task_name", "date(audit_time) AS day")
        .groupBy("task_name", "day")
        .agg(*parse_exprs("count(*) AS actual_rows"))
    )
    volumes = (
        manifest.tables.select("task_name")
        .distinct()
        .selectExpr("task_name", f"{all_dates.every_date()} AS day")
        .join(counts, ["task_name", "day"], "left")
        .fillna(0, ["actual_rows"])
    )
    return (
        forecast_volumes(volumes, training_dates)
        .filter(f"day > {literal(training_dates.upper)}")
        .selectExpr("task_name", "day AS forecast_date", "actual_rows", "forecast_rows")
    )


def detect_volume_outliers(volumes: DataFrame, threshold: float) -> DataFrame:
    """Return the outliers in gap-filled time series of ``table_id``, ``audit_date`` and ``source_count``.

    ``usual_rows`` is the table's workday or weekend median. ``score`` is a robust z-score computed
    after an Anscombe transform, which stabilizes the variance of counts at about 1 for any table
    size. An outlier must also be at least twice, or at most half, the median.
    """
    day_type_window = "OVER (PARTITION BY table_id, weekday(audit_date) >= 5)"
    robust_stddev = f"greatest(1, {literal(MAD_TO_STDDEV)} * median(abs(distance)) {day_type_window})"
    return (
        volumes.selectExpr("*", f"median(source_count) {day_type_window} AS usual_rows")
        .selectExpr(
            "*",
            "2 * (sqrt(source_count + 3 / 8) - sqrt(usual_rows + 3 / 8)) AS distance",
        )
        .selectExpr("* EXCEPT (distance)", f"distance / {robust_stddev} AS score")
        .filter(f"abs(score) >= {literal(threshold)}")
        .filter("source_count >= 2 * usual_rows OR source_count <= usual_rows / 2")
        .selectExpr(
            "*",
            """CASE
                WHEN score > 0 THEN 'BULK_UPDATE'
                WHEN source_count = 0 THEN 'DEAD_DAY'
                ELSE 'PURGE'
            END AS anomaly""",
        )
    )


def flag_unusual_volumes(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-01-01",
    last_date: str = "2024-03-31",
    threshold: float = 4.0,
) -> DataFrame:
    """Return days with anomalous volume (bulk update, purge or no rows) for tables with an audit column.

    If ``counts_agree`` is true, the replica matched its source, so a count check would miss the anomaly.
    """
    dates = DateWindow.parse(first_date, last_date)
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    counts = count_rows_by_day(ManifestRowJoiner(manifest, dataset.rows, dates=dates))
    volumes = (
        manifest.tables.selectExpr(
            "table_id", *TABLE_KEY, f"{dates.every_date()} AS audit_date"
        )
        .join(counts, ["table_id", "audit_date"], "left")
        .fillna(0, ["source_count", "target_count"])
    )
    return detect_volume_outliers(volumes, threshold).selectExpr(
        *TABLE_KEY,
        "audit_date",
        "anomaly",
        "source_count",
        "target_count",
        "usual_rows",
        "score",
        "source_count = target_count AS counts_agree",
    )
