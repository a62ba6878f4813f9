"""Perplexity-based quality filtering using language models trained on trusted text."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    lead,
    least,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from deskpulse.llm.corpus import text_hash, text_or_empty, uniform
from deskpulse.llm.kneser_ney import KneserNey, text_key
from deskpulse.operators.joins import Dimension, salted_join
from deskpulse.sources.storage import (
    materialize,
    eager_shuffle_cleanup,
    use_small_batches,
)

# When trusted texts are sampled, each language contributes this many on top of the requested share.
BASE_TRAINING_DOCUMENTS = 100

# Width of the log-perplexity histogram bins. Thresholds fall between bins.
_BIN_NATS = 0.05

# Models whose combined trusted text fits in this many bytes are always trained together.
_MIN_GROUP_BYTES = 2**23


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    training_share: float = 1.0,
    max_training_documents: int | None = None,
    keep_share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Score documents with per-``lang`` Kneser-Ney models and mark those up to a perplexity quantile as kept.

    A text is trusted if ``labels`` gives it ``quality`` 1 and doesn't flag it ``toxic``. Training uses all trusted
    text unless limited by ``training_share`` or ``max_training_documents``. To avoid leakage, each language is
    split into two folds with one model each, and every text is scored by the model trained on the other fold.
    Models are trained, applied and dropped in groups, so scratch space scales with the largest model.

    The quantile is computed over all documents in the language. It is ``keep_share`` if given. Otherwise it is
    chosen to misclassify the fewest labelled documents, so nothing is rejected from a clean language.

    Returns one row per input row with ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the language's
    ``keep_share`` and ``max_perplexity``, ``kept`` and ``text_hash``. Null texts and texts without words are
    rejected. Texts that have no model because trusted text is missing are kept. Both have a null perplexity.
    A null language is treated as a separate language, duplicate rows get the same result, and conflicting
    labels resolve to the worst one.
    """
    docs_with_fold = docs.select(
        col("doc_id").cast("bigint"),
        "lang",
        coalesce("lang", lit("")).alias("language"),
        text_or_empty().alias("text"),
        text_hash().alias("text_hash"),
    ).withColumn("half", pmod("text_hash", lit(2)))
    train_model, score_model = (
        xxhash64("language", fold) for fold in (col("half"), 1 - col("half"))
    )
    to_score = docs_with_fold.withColumn("model", score_model)
    worst_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    derived_cols = (
        text_key().alias("text_key"),
        train_model.alias("own_model"),
        octet_length("text").alias("n_bytes"),
    )
    doc_metadata = to_score.select(
        "doc_id", "lang", "language", "text_hash", *derived_cols
    )
    with use_small_batches(docs.sparkSession), eager_shuffle_cleanup(docs.sparkSession):
        labelled = materialize(
            salted_join(doc_metadata, worst_labels, ["doc_id"], "left")
        )

        trusted = labelled.where("quality = 1 AND toxic IS DISTINCT FROM 1")
        sampled = materialize(
            sample_training_texts(trusted, training_share, max_training_documents, seed)
        )
        training_keys = Dimension.of(sampled, ["language", "text_hash"])
        group_scores = []
        for group_filter in _model_group_filters(trusted):
            training_docs = training_keys.join(
                docs_with_fold.withColumn("model", train_model).where(group_filter)
            )
            with KneserNey.train(
                training_docs.select("model", "text").distinct(), order
            ) as model:
                group_scores.append(
                    materialize(model.perplexities(to_score.where(group_filter)))
                )

        perplexity_or_null = when(col("n_words") > 0, col("perplexity"))
        scores = reduce(DataFrame.union, group_scores).withColumn(
            "perplexity", perplexity_or_null
        )
        scored = materialize(salted_join(labelled, scores, ["text_key"]))
    with_cutoffs = Dimension.of(
        materialize(_compute_thresholds(scored, keep_share)), ["language"]
    ).join(scored, "left")
    is_kept = coalesce(col("perplexity") <= col("max_perplexity"), col("n_words") > 0)
    return with_cutoffs.select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "keep_share",
        "max_perplexity",
        is_kept.alias("kept"),
        "text_hash",
    )


def sample_training_texts(
    trusted: DataFrame,
    share: float = 1.0,
    max_documents: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the distinct ``language`` and ``text_hash`` pairs to train on, optionally downsampled.

    Each language's quota is ``BASE_TRAINING_DOCUMENTS`` plus ``share`` of its texts, capped at the number
    available. If the quotas sum to more than ``max_documents``, they are scaled down proportionally. Sampling
    is hash-based, so it needs no sort, but the quotas are expected counts rather than exact ones.
    """
    if not 0 <= share <= 1:
        raise ValueError("the training share must be from 0 to 1")
    distinct_texts = trusted.select("language", "text_hash").distinct()
    count = col("count")
    if share == 1 and max_documents is None:
        return distinct_texts
    quota = least(count, BASE_TRAINING_DOCUMENTS + share * count)
    quotas = materialize(
        distinct_texts.groupBy("language").count().withColumn("quota", quota)
    )
    scale = (
        1.0
        if max_documents is None
        else min(1.0, max_documents / (quotas.agg(F.sum("quota")).first()[0] or 1))
    )
    is_sampled = uniform(seed, "text_hash") * count < scale * col("quota")
    return (
        Dimension.of(quotas, ["language"])
        .join(distinct_texts)
        .where(is_sampled)
        .select(*distinct_texts.columns)
    )


def _model_group_filters(trusted: DataFrame) -> list[Column]:
    """Bin-pack models by trusted text size and return one filter per group. Each ``model`` matches exactly one.

    A group's capacity is the size of the largest model or ``_MIN_GROUP_BYTES``, whichever is greater.
    """
    sizes = (
        trusted.groupBy("own_model")
        .agg(F.sum("n_bytes").alias("size"))
        .select("size", "own_model")
        .collect()
    )
    capacity = max([_MIN_GROUP_BYTES, *(size for size, _ in sizes)])
    groups, remaining_bytes = [[]], capacity
    for size, model in sorted(sizes, reverse=True):
        if size > remaining_bytes:
            groups.append([])
            remaining_bytes = capacity
        groups[-1].append(model)
        remaining_bytes -= size
    # The last group is a catch-all that also covers models with no trusted text.
    leading = groups[:-1]
    return [
        *map(col("model").isin, leading),
        ~col("model").isin([model for group in leading for model in group]),
    ]


def _compute_thresholds(scored: DataFrame, keep_share: float | None) -> DataFrame:
    """Return each language's highest accepted perplexity and the exact share of documents at or below it."""
    histogram = (
        scored.where(col("perplexity").isNotNull())
        .groupBy("language", ceil(log("perplexity") / _BIN_NATS).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.max("perplexity").alias("highest"),
            (count_if(col("quality") == 1) - count_if(col("quality") == 0)).alias(
                "merit"
            ),
        )
    )
    language_window = Window.partitionBy("language")
    cumulative_window = language_window.orderBy("bin")
    cumulative_bins = histogram.withColumns(
        {
            "share": F.sum("n").over(cumulative_window)
            / F.sum("n").over(language_window),
            "merit": F.sum("merit").over(cumulative_window),
            "next_bin": coalesce(lead("bin").over(cumulative_window), lit(math.inf)),
        }
    ).withColumn("is_best", col("merit") == F.max("merit").over(language_window))
    if keep_share is None:
        # The midpoint of the gap between high- and low-quality labels is the safest cutoff for unlabelled documents.
        lower_bin = F.min(when(col("is_best"), col("bin"))).over(language_window)
        upper_bin = F.max(when(col("is_best"), col("next_bin"))).over(language_window)
        last_bin = (lower_bin + upper_bin) / 2
    else:
        last_bin = F.min(when(col("share") >= keep_share, col("bin"))).over(
            language_window
        )
    accepted = cumulative_bins.withColumn("last_bin", last_bin).where("bin <= last_bin")
    return accepted.groupBy("language").agg(
        F.max("share").alias("keep_share"), F.max("highest").alias("max_perplexity")
    )
