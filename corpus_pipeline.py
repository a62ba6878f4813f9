"""Pipeline from raw documents to packed training sequences: quality filtering, exact and near dedup, mixing, packing.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All but the last return the ``documents`` schema; extra columns are dropped. Null text is treated as
empty, other nulls are treated as ordinary values, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.corpus import (
    DOCUMENT_COLUMNS,
    filter_documents,
    read_corpus,
    word_count,
)
from deskpulse.llm.exact_dedup import DigestIndex
from deskpulse.llm.jobs import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    ids_crc32,
    build_standard_mix,
)
from deskpulse.llm.mixing import explode_repeats
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality import classify_quality
from deskpulse.llm.simhash import find_near_duplicates
from deskpulse.llm.tokenizing import resolve_tokenizer_path
from deskpulse.sources.storage import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with too high a perplexity for their language. Does not deduplicate.

    The language models are trained on all documents marked as trusted in ``labels``.
    """
    return filter_documents(
        docs, classify_quality(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    index = DigestIndex(create_scratch_folder(spark, "digests"), docs.count())
    return filter_documents(docs, index.deduplicate(docs), once=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of SimHash near duplicates."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4), once=True
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix. Each appears zero, one or two times, with its id unchanged."""
    mixed = build_standard_mix(docs.select(*DOCUMENT_COLUMNS), word_count())
    return explode_repeats(mixed).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return each piece with its position and token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        ids_crc32(),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
