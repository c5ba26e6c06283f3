"""Small synthetic corpora and DataFrame helpers for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countersign.sources.local import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE  two\tThree",
    "one two three",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ é ́x",
    "no break em\x1cfile\x85next \x00nul",
    "日本語のテキスト 👩‍👩‍👧 x",
    "it's they'll 'tis ''s 3rd 1,234.5 a_b (c) don'T",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "x" * 5000,
]


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
