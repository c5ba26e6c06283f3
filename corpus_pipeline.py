"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Null text is treated
as empty and stays null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.llm import bpe, decontamination, simhash, substrings, toxicity
from countersign.llm.jobs import read_table, toxicity_model
from countersign.llm.shuffles import releasing_shuffles
from countersign.stores.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. All rows are kept, even if their text becomes empty."""
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    other_cols = F.col("rest")
    is_modified = F.col("n_removed") > 0
    updated_cols = {
        "text": F.when(is_modified, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(is_modified, F.length("kept_text")).otherwise(
            other_cols["n_chars"]
        ),
    }
    return deduped_df.select(
        *(updated_cols.get(name, other_cols[name]).alias(name) for name in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, the packed ``token_ids`` and the decoded text."""
    return bpe.encode(docs, with_decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(result, name)
    return docs
