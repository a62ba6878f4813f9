"""Tests for perplexity against a recursive Kneser-Ney reference, and quality predictions against held-out labels."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from deskpulse.llm.corpus import read_corpus, text_hash
from deskpulse.llm.kneser_ney import VOCABULARY_SIZE, KneserNey, discounts, text_key
from deskpulse.llm.quality import classify_quality, sample_training_texts
from deskpulse.operators.slicing import SLICE_ROWS_SETTING
from tests.llm.rows import count_row_occurrences
from tests.llm.scratch import scratch_sizes, make_high_cardinality_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        raw_counts = Counter(
            ngram[skip:]
            for text in texts
            for ngram in self.ngrams(text)
            for skip in range(len(ngram))
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.following = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = {
            n: [0, *discounts([counts_of_counts[n, count] for count in (1, 2, 3, 4)])]
            for n, _ in counts_of_counts
        }

    def ngrams(self, text: str) -> list[tuple]:
        tokens = [
            "start",
            *(token for _, run in groupby(text.split()) for token in enumerate(run)),
            "end",
        ]
        return [
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / VOCABULARY_SIZE
        )
        if not (counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(word_count, 3)] for word_count in counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.ngrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def make_synthetic_text(rng: random.Random, n_words: int, prefix: str = "w") -> str:
    return " ".join(
        rng.choices(
            [f"{prefix}{n}" for n in range(300)],
            [1 / (n + 1) for n in range(300)],
            k=n_words,
        )
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts([9, 0, 0, 0]) == discounts([1, 1, 50, 1]) == [0.5, 1.0, 1.5]


def test_perplexities_match_reference_model(spark):
    rng = random.Random(0)
    training_texts = {
        1: [make_synthetic_text(rng, rng.randrange(120)) for _ in range(80)],
        2: ["w0 w1 w1 w1", "w0", ""],
    }
    eval_texts = [
        *training_texts[1][:5],
        *(make_synthetic_text(rng, n) for n in (1, 2, 50, 900)),
        "",
        "w0 " * 30,
        "never seen",
    ]
    references = {
        model_id: ReferenceNgramModel(texts, 3)
        for model_id, texts in training_texts.items()
    }

    def make_df(rows):
        return spark.createDataFrame(
            pa.table(list(zip(*rows)), ["model", "text"])
        ).coalesce(3)

    model = KneserNey.train(
        make_df(
            (model_id, text)
            for model_id, texts in training_texts.items()
            for text in texts
        )
    )
    eval_df = make_df(
        [(model_id, text) for model_id in (1, 2, 3) for text in eval_texts] * 2
    )
    for head_size in (0, 200, 10**6):
        result = eval_df.withColumn("text_key", text_key()).join(
            model.perplexities(eval_df, head_size), "text_key"
        )
        actual = {(row.model, row.text): row.perplexity for row in result.collect()}
        expected = {
            (model_id, text): reference.perplexity(text)
            for model_id, reference in references.items()
            for text in eval_texts
        }
        assert {actual.pop((3, text)) for text in eval_texts} == {None}
        assert actual == pytest.approx(expected, rel=1e-5)

    vocabulary = list(references[1].following[()])
    context = ((0, "w0"), (0, "w1"))
    oov_mass = (VOCABULARY_SIZE - len(vocabulary)) * references[1].probability(
        (*context, "other")
    )
    assert sum(
        references[1].probability((*context, word)) for word in vocabulary
    ) + oov_mass == pytest.approx(1)


def test_salting_skewed_boilerplate_preserves_perplexities(spark, setting, capsys):
    rng = random.Random(0)
    boilerplate = "all rights are reserved"
    training_texts = [boilerplate, *(make_synthetic_text(rng, 40) for _ in range(10))]
    eval_texts = [f"{make_synthetic_text(rng, 8)} {boilerplate}" for _ in range(1000)]
    training_df, eval_df = (
        spark.createDataFrame(pa.table({"model": [1] * len(t), "text": t}))
        for t in (training_texts, eval_texts)
    )
    model = KneserNey.train(training_df, order=2)
    reference = ReferenceNgramModel(training_texts, 2)

    setting(SLICE_ROWS_SETTING, 300)
    scores = model.perplexities(eval_df, head_size=0)
    scores.explain()
    assert "_salt" in capsys.readouterr().out
    actual = (
        eval_df.withColumn("text_key", text_key())
        .join(scores, "text_key")
        .select("text", "perplexity")
    )
    assert dict(actual.collect()) == pytest.approx(
        {text: reference.perplexity(text) for text in eval_texts}, rel=1e-5
    )


@pytest.mark.parametrize(
    ("n_texts", "share", "bound", "n_common", "n_rare"),
    [
        (5_000, 0.1, 10**6, 600, 140),
        (50_000, 0.1, 10**6, 5_100, 140),
        (5_000, 1.0, 10**6, 5_000, 400),
        (5_000, 1.0, 2_700, 2_500, 200),
    ],
)
def test_training_sample_scales_with_corpus_up_to_limit(
    spark, n_texts, share, bound, n_common, n_rare
):
    trusted_df = spark.range(n_texts + 400).selectExpr(
        "if(id < 400, 'rare', 'common') AS language", "id AS text_hash"
    )
    sample_counts = dict(
        sample_training_texts(trusted_df.union(trusted_df), share, bound)
        .groupBy("language")
        .count()
        .collect()
    )
    assert sample_counts == pytest.approx({"common": n_common, "rare": n_rare}, rel=0.1)


def test_classifier_per_class_recall_on_held_out_labels(spark, samples):
    docs, labels = (
        read_corpus(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    predictions = classify_quality(docs, labels.where("doc_id % 2 = 0"))
    confusion_matrix = count_row_occurrences(
        predictions.join(labels.where("doc_id % 2 = 1"), "doc_id"), "quality kept"
    )
    assert confusion_matrix[1, True] >= 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.8 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_each_language_has_its_own_threshold(spark, documents, odd_rows):
    rng = random.Random(0)
    clean_rows = [
        (100 + n, make_synthetic_text(rng, 200, "wv"[n % 2]), ["en", None][n % 2])
        for n in range(60)
    ]
    low_quality_rows = [
        (200, "ZZ!! QQ!! " * 20, "en"),
        (201, "w0 " * 100, "en"),
        (None, "a | b | c", "en"),
    ]
    long_row = (202, make_synthetic_text(rng, 100_000), "en")
    null_lang_row = (203, "no junk is known here", None)
    rows = [
        *clean_rows,
        clean_rows[0],
        *low_quality_rows,
        long_row,
        null_lang_row,
        *((doc_id, text, "xx") for doc_id, text in odd_rows),
    ]
    labels = [
        *((100 + n, 1, None) for n in range(40)),
        (200, 0, 0),
        (200, 1, 0),
        (None, 1, 0),
        (201, None, None),
    ]
    predictions = classify_quality(
        documents(rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_training_documents=30,
    )
    actual = count_row_occurrences(
        predictions.selectExpr("*", "perplexity IS NULL AS unscored"),
        "doc_id kept unscored",
    )
    assert actual == Counter(
        [
            (doc_id, True, False)
            for doc_id, *_ in [*clean_rows, clean_rows[0], long_row, null_lang_row]
        ]
        + [(doc_id, False, False) for doc_id, *_ in low_quality_rows]
        + [(doc_id, bool((text or "").strip()), True) for doc_id, text in odd_rows]
    )


def test_keep_share_sets_quantile_threshold_over_all_documents(spark, documents):
    rng = random.Random(0)
    rows = [
        (
            n,
            make_synthetic_text(rng, 100)
            + " "
            + make_synthetic_text(rng, 3 * n, f"odd{n}"),
            "en",
        )
        for n in range(50)
    ]
    labels = spark.createDataFrame([(n, 1, 0) for n in range(12)], LABELS_SCHEMA)
    predictions = (
        classify_quality(documents(rows), labels, order=1, keep_share=0.6)
        .orderBy("perplexity")
        .collect()
    )
    n_kept = round(50 * predictions[0].keep_share)
    assert 30 <= n_kept <= 33
    assert [row.kept for row in predictions] == [True] * n_kept + [False] * (
        50 - n_kept
    )
    assert predictions[0].max_perplexity == predictions[n_kept - 1].perplexity


def test_models_train_on_all_trusted_texts(spark, documents):
    rng = random.Random(0)
    docs = documents([(n, make_synthetic_text(rng, 20), "en") for n in range(400)])
    labels = spark.createDataFrame([(n, 1, 0) for n in range(400)], LABELS_SCHEMA)
    rows = [
        (doc_id, text, digest % 2)
        for doc_id, text, digest in docs.select("doc_id", "text", text_hash()).collect()
    ]
    references = [
        ReferenceNgramModel(
            [text for _, text, fold in rows if fold == training_fold], 3
        )
        for training_fold in (0, 1)
    ]
    expected = {
        doc_id: references[1 - fold].perplexity(text) for doc_id, text, fold in rows
    }
    actual = classify_quality(docs, labels).select("doc_id", "perplexity")
    assert dict(actual.collect()) == pytest.approx(expected, rel=1e-5)


def test_peak_scratch_usage_is_bounded_relative_to_training_size(spark, documents):
    rows = make_high_cardinality_rows(400)
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id, *_ in rows], LABELS_SCHEMA
    )
    with scratch_sizes(spark) as sizes:
        assert classify_quality(documents(rows), labels).where(
            "perplexity > 0"
        ).count() == len(rows)
    assert max(sizes) < 8 * sum(len(text) for _, text, _ in rows)


@pytest.mark.parametrize("order", [3, 4])
def test_split_pairs_and_multiple_passes_preserve_perplexities(
    spark, setting, monkeypatch, order
):
    rng = random.Random(0)
    texts = [
        " of the ".join(make_synthetic_text(rng, 2) for _ in range(6))
        for _ in range(900)
    ]
    training_texts = texts[:600]
    eval_texts = texts[300:]
    training_df, eval_df = (
        spark.createDataFrame(pa.table({"model": [1] * len(t), "text": t}))
        for t in (training_texts, eval_texts)
    )
    n_shards = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "deskpulse.llm.ngrams._SHARD_BYTES", sum(map(len, training_texts)) // n_shards
    )
    setting(SLICE_ROWS_SETTING, 300)

    with KneserNey.train(training_df, order) as model:
        assert len(model.layout.split_pairs) > 0 and model.layout.n_shards >= n_shards
        scores = model.perplexities(eval_df.union(eval_df), head_size=0)
        actual = dict(
            eval_df.withColumn("text_key", text_key())
            .join(scores, "text_key")["text", "perplexity"]
            .collect()
        )
    reference = ReferenceNgramModel(training_texts, order)
    assert actual == pytest.approx(
        {text: reference.perplexity(text) for text in eval_texts}, rel=1e-5
    )


def test_sequentially_trained_models_match_reference(spark, documents, monkeypatch):
    rng = random.Random(0)
    training_counts = []
    original_train = KneserNey.train
    docs = documents(
        [(n, make_synthetic_text(rng, 20), "en" if n < 60 else "xx") for n in range(64)]
    )
    labels = spark.createDataFrame([(n, 1, 0) for n in range(60)], LABELS_SCHEMA)
    rows = docs.where("lang = 'en'").select("doc_id", "text", text_hash()).collect()
    references = [
        ReferenceNgramModel([text for _, text, digest in rows if digest % 2 == fold], 3)
        for fold in (0, 1)
    ]
    expected = {
        doc_id: references[1 - digest % 2].perplexity(text)
        for doc_id, text, digest in rows
    }
    monkeypatch.setattr("deskpulse.llm.quality._MIN_GROUP_BYTES", 0)
    monkeypatch.setattr(
        KneserNey,
        "train",
        lambda texts, order: training_counts.append(texts.count())
        or original_train(texts, order),
    )

    actual = dict(
        classify_quality(docs, labels).select("doc_id", "perplexity").collect()
    )
    assert len(training_counts) == 2 and sum(training_counts) == 60
    assert [actual.pop(doc_id) for doc_id in range(60, 64)] == [None] * 4
    assert actual == pytest.approx(expected, rel=1e-5)
