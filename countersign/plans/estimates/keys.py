"""Approximate row key metrics that avoid shuffling every key."""

from pyspark.sql import DataFrame, SparkSession

from countersign.errors import SetupError
from countersign.functions.expressions import parse_exprs
from countersign.functions.sketches import MERGE_BUCKET
from countersign.operators.manifest import TABLE_KEY, load_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset

# 2^14 registers give a standard error of 0.8 percent in 8 KB; small sets are counted exactly.
SKETCH_BITS = 14


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts, plus approximate distinct key counts for each side and their union.

    Fewer keys than rows suggests duplicates. More keys in the union than on one side suggests that
    the key sets differ. Only HyperLogLog sketches are shuffled.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset)
    side_filters = {"source": "is_source", "target": "NOT is_source"}
    sketch_filters = side_filters | {"either": "true"}
    sketches_df = (
        ManifestRowJoiner(manifest, dataset.rows, audit_times=False)
        .both("table_id", "is_source", "row_id")
        .groupBy("table_id", "is_source", *parse_exprs(MERGE_BUCKET))
        .agg(
            *parse_exprs(
                "count(*) AS size", f"hll_sketch_agg(row_id, {SKETCH_BITS}) AS keys"
            )
        )
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                *(
                    f"sum(size) FILTER (WHERE {condition}) AS {name}_count"
                    for name, condition in side_filters.items()
                ),
                *(
                    f"hll_union_agg(IF({condition}, keys, NULL)) AS {name}"
                    for name, condition in sketch_filters.items()
                ),
            )
        )
    )
    # Union each sketch with itself so the estimate depends only on the key set, not on insertion order.
    estimate_exprs = (
        f"coalesce(hll_sketch_estimate(hll_union({name}, {name})), 0) AS {name}_keys"
        for name in sketch_filters
    )
    return manifest.complete(sketches_df).selectExpr(
        *TABLE_KEY, "source_count", "target_count", *estimate_exprs
    )


def sampled_loss_estimate(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate how many source keys are missing from each replica by sampling one key in ``one_in``.

    Sampling is hash-based and deterministic, so both sides and every rerun select the same keys.
    """
    if one_in < 1:
        raise SetupError("one_in must be at least 1")
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset).with_columns(
        "xxhash64(task_name, table_name) AS seed"
    )
    sample_counts_df = (
        ManifestRowJoiner(manifest, dataset.rows, audit_times=False)
        .both("table_id", "seed", "row_id", "is_source")
        .filter(f"pmod(xxhash64(seed, row_id), {one_in}) = 0")
        .groupBy("table_id", "row_id")
        .agg(*parse_exprs("any(is_source) AS at_source", "every(is_source) AS missing"))
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                "count_if(at_source) AS sampled_keys",
                "count_if(missing) AS sampled_missing",
            )
        )
    )
    return manifest.complete(sample_counts_df).selectExpr(
        *TABLE_KEY,
        "sampled_keys",
        "sampled_missing",
        f"sampled_missing * {one_in} AS estimated_missing",
    )
