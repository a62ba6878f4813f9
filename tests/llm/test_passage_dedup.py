"""Tests for passage deduplication against a brute-force word n-gram count."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from deskpulse.llm import jobs
from deskpulse.llm.passage_dedup import remove_repeated_passages
from deskpulse.llm.suffixes import Anchors
from deskpulse.llm.words import Words
from tests.llm.rows import count_row_occurrences, id_order

COLUMNS = "doc_id n_words n_repeated_words n_removed_words text"


def brute_force_dedup(rows: list[tuple], min_words: int) -> Counter:
    docs = sorted(
        {(doc_id, text or "") for doc_id, text, *_ in rows},
        key=lambda doc: id_order(doc[0]),
    )
    words_by_doc = [
        re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text) for _, text in docs
    ]
    ngrams_by_doc = [
        list(
            zip(*([word for word, _ in words[offset:]] for offset in range(min_words)))
        )
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    results = Counter()
    for (doc_id, text), words, ngrams in zip(docs, words_by_doc, ngrams_by_doc):
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeated.update(range(start, start + min_words))
                removed.update(range(start, start + min_words) if ngram in seen else ())
                seen.add(ngram)
        deduped_text = "".join(
            word + space
            for position, (word, space) in enumerate(words)
            if position not in removed
        )
        results[
            doc_id,
            len(words),
            len(repeated),
            len(removed),
            re.match(r"[\x20\x09-\x0D]*", text)[0] + deduped_text,
        ] += 1
    return results


def test_keeps_first_occurrence_and_reports_spans_in_code_points(documents):
    rows = [
        (2, "é😀 a b\nc d  end a b c"),
        (1, "a b c d"),
        (3, "b c x c d"),
        (4, " a b c d "),
    ]
    result = (
        remove_repeated_passages(documents(rows), min_words=3, window=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_repeated_words, list(map(tuple, row.removed)), row.text)
        for row in result
    ] == [
        (4, [], "a b c d"),
        (7, [(3, 12), (16, 21)], "é😀 end "),
        (0, [], "b c x c d"),
        (4, [(1, 9)], " "),
    ]


@pytest.mark.parametrize(
    ("window", "shard_size"),
    [(6, 50_000), (6, 40), (9, 200)],
    ids=["whole", "split", "wide"],
)
def test_finds_all_repeated_passages_in_similar_texts(documents, window, shard_size):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(60))))
        for n in range(80)
    ]
    rows += [(80, "a " * 70), (81, "b c " * 40)]
    assert count_row_occurrences(
        remove_repeated_passages(documents(rows), 9, window, shard_size), COLUMNS
    ) == brute_force_dedup(rows, 9)


def test_handles_edge_cases_and_min_passage_length_boundary(documents, odd_rows):
    words = dict(odd_rows)[2**40].split()
    rows = [
        *odd_rows,
        (2**41, " ".join(words[100:149])),
        (None, " ".join(["new", *words[900:950], "too"])),
    ]
    result = count_row_occurrences(remove_repeated_passages(documents(rows)), COLUMNS)
    assert result == brute_force_dedup(rows, 50)
    assert (None, 52, 50, 50, "new too") in result


def test_sample_data_matches_brute_force(spark, samples, sample_rows):
    assert count_row_occurrences(
        jobs.repeated_passages(spark, str(samples / "sf0.001")), COLUMNS
    ) == brute_force_dedup(sample_rows, 50)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_anchors_select_small_fraction_of_suffixes(odd_rows):
    words = Words.of(pa.array([dict(odd_rows)[2**40]]))
    assert len(Anchors.of(words, 50, 32).places) < 0.07 * len(words.starts)


def test_words_differing_in_any_byte_have_distinct_hashes():
    words = [
        "a",
        "a\0",
        "a" * 200,
        *("a" * n + "b" + "a" * m for n in (0, 7, 8, 63, 64, 199) for m in (0, 9)),
    ]
    hashes = Words.of(pa.array([" ".join(words), "\n".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]
