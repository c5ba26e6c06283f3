"""Jobs that run each operator on its full input table in a data directory, using production settings.

Where operators return texts, ids or intervals, the jobs report digests and counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.llm import (
    bpe,
    chat,
    decontamination,
    html_extraction,
    language_model,
    neighbours,
    simhash,
    substrings,
    token_counts,
    toxicity,
)

CONTEXT_TOKENS = 2048
QUERY_ID_MODULUS = 100
FOLDS = 5
TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return a predicate that is true for rows whose ``doc_id`` hashes to the given holdout fold."""
    return F.expr(f"crc32(string(doc_id)) % {FOLDS} <=> {fold}")


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the conversation snapshots in the chat log and render the result as ChatML."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by ``QUERY_ID_MODULUS``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(f"vec_id % {QUERY_ID_MODULUS} = 0"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, and the count and digest of its matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and the digest of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    cleaned = substrings.remove_repeated_passages(docs)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.nvl(words, F.lit("")), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on all but the holdout fold."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(LANGUAGE_MODEL_FOLD)
    )
    model = language_model.train(docs.filter("NOT held_out"))
    scored = language_model.score(docs, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_FOLD))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity.score(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    held_out = in_fold(TOXICITY_FOLD).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", F.expr("int(score >= 0.5) AS predicted")
    )
