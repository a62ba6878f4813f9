"""Jobs that run the corpus operators on stored tables. Large outputs, such as token ids, are reported by checksum."""

from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    transform,
)

from deskpulse.llm import neighbors
from deskpulse.llm.corpus import read_corpus, word_count
from deskpulse.llm.exact_dedup import DigestIndex
from deskpulse.llm.flow import allocate_capped_targets
from deskpulse.llm.mixing import SourcePool
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.passage_dedup import remove_repeated_passages
from deskpulse.llm.pii.detection import detect_pii, fit_tagger
from deskpulse.llm.quality import classify_quality
from deskpulse.llm.simhash import find_near_duplicates
from deskpulse.llm.token_counts import count_tokens
from deskpulse.llm.token_files import read_token_files, write_token_files
from deskpulse.llm.tokenizing import resolve_tokenizer_path
from deskpulse.sources.storage import get_job_folder
from deskpulse.sources.versioned import publish

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# The standard mix assigns these weights round-robin to the sources, sorted by name.
MIX_WEIGHTS = (5, 2, 1)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_corpus(spark, data_dir), tokenizer_path, PACKING_END_ID, capacity
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", ids_crc32(), "sequence_id", "offset"
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    training_share: float = 1.0,
    max_training_documents: int | None = None,
    keep_share: float | None = None,
) -> DataFrame:
    """Return each document's perplexity under models of trusted text and whether it passes its language's threshold."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    training_options = {
        "training_share": training_share,
        "max_training_documents": max_training_documents,
    }
    return classify_quality(
        docs, labels, keep_share=keep_share, **training_options
    ).drop("text_hash")


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expected_texts: int = 0,
) -> DataFrame:
    """Map each document to the canonical document with the same text.

    Given an output folder, ``verdicts`` stores this result and ``index`` persists the text digests for later runs.
    """
    docs = read_corpus(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "exact_duplicates")
    results = (
        DigestIndex(folder / "index", expected_texts or docs.count())
        .deduplicate(docs)
        .drop("text_hash")
    )
    return publish(results, folder / "verdicts") if output_dir else results


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur earlier in the corpus, and report their spans."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir), min_words, window=max(1, 2 * min_words // 3)
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    doc_sizes = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = build_standard_mix(doc_sizes, col("size"), share, max_repeats)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_neighbors(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbors.find_nearest_neighbors(
        vectors, vectors.where(col("vec_id") % query_every == 0), k
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    groups = find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def personal_data(
    spark: SparkSession, data_dir: str, *, mask: bool = False
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in standard notation."""
    docs = read_corpus(spark, data_dir)
    standard_spans = F.filter("spans", lambda span: span["is_standard"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(standard_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(docs, fit_tagger(docs), mask).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(standard_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        *(["text"] if mask else []),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = SEQUENCE_TOKENS,
    tokenizer: str = WORD_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(tokenizer, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    end_id: int = 1,
    tokenizer: str = WORD_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back to report each document's offset and checksum."""
    folder = get_job_folder(spark, output_dir, "token_files")
    write_token_files(
        read_corpus(spark, data_dir),
        folder,
        resolve_tokenizer_path(tokenizer, tokenizer_dir),
        end_id,
    )
    return read_token_files(folder).select("doc_id", "start", "n_tokens", ids_crc32())


def build_standard_mix(
    docs: DataFrame, size: Column, share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Mix documents by ``source`` to ``share`` times their total size, and add ``source_size`` and ``target``.

    ``MIX_WEIGHTS`` are assigned round-robin to the sources, sorted by code point with the null source last.
    """
    pool = SourcePool.of(docs.drop("source_size", "target"), array("source"), size)
    sizes = pool.source_sizes
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = allocate_capped_targets(
        sizes,
        dict(zip(names, cycle(MIX_WEIGHTS))),
        share * sum(sizes.values()),
        max_repeats,
    )
    plan = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "source": pa.array(names, pa.string()),
                "source_size": pa.array([sizes[name] for name in names], pa.int64()),
                "target": pa.array(
                    [float(targets[name]) for name in names], pa.float64()
                ),
            }
        )
    )
    mixed = pool.mix(targets, max_repeats)
    return mixed.join(broadcast(plan), mixed["source"].eqNullSafe(plan["source"])).drop(
        plan["source"]
    )


def ids_crc32() -> Column:
    """Return the CRC32 checksum of the ``ids`` column, which holds little-endian unsigned 32-bit token ids."""
    return crc32("ids").alias("ids_crc32")
