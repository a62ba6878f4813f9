"""Corpus table schemas, and the text, word and document key expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from deskpulse.sources.storage import Folder
from deskpulse.sources.tables import require_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table with its declared schema."""
    path = require_path(
        Folder(spark, data_dir) / f"{name}.parquet", f"input table '{name}'"
    )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce("text", lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def word_count() -> Column:
    """Count the words in a document."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def text_hash() -> Column:
    """Hash the text. With ``doc_id`` this forms a composite document key, even when ids are duplicated or null."""
    return xxhash64(text_or_empty())


def doc_order() -> Column:
    """Return ``doc_id`` as a non-null sort and join key. Null ids sort last."""
    return coalesce("doc_id", lit(2**63 - 1))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def filter_documents(
    docs: DataFrame, keep_flags: DataFrame, once: bool = False
) -> DataFrame:
    """Return the standard columns of documents marked ``kept`` in ``keep_flags``, keyed by ``doc_id`` and ``text_hash``.

    If ``once`` is set, also deduplicate rows with the same id and text.
    """
    join_keys = ["doc_order", "text_hash"]
    keyed_docs = docs.select(
        doc_order().alias("doc_order"),
        text_hash().alias("text_hash"),
        struct(*DOCUMENT_COLUMNS).alias("document"),
    )
    if once:
        keyed_docs = keyed_docs.groupBy(*join_keys).agg(
            F.min("document").alias("document")
        )
    retained_keys = (
        keep_flags.where("kept")
        .select(doc_order().alias("doc_order"), "text_hash")
        .distinct()
    )
    return keyed_docs.join(retained_keys, join_keys, "left_semi").select("document.*")
