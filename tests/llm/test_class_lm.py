"""Test that word classes locally maximize likelihood and scores match a per-token reference."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from moodline.llm import class_lm, exchange, jobs
from moodline.llm.word_classes import cluster_words
from moodline.session import default_settings
from tests.llm.corpus import ascii_lower, documents, edge_case_rows, split_words
from tests.support import assert_rows_equal

END_TOKEN = " "


def tokens(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def unigram_rows(rows, is_held_out):
    counts = Counter(
        t for key, text, *_ in rows if not is_held_out(key) for t in tokens(text)
    )
    n_tokens, expected = counts.total(), []
    for key, text, *_ in rows:
        freqs = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((c + 1) / (n_tokens + len(counts) + 1)) for c in freqs
        )
        expected.append(
            (
                key,
                is_held_out(key),
                len(freqs),
                sum(map(bool, freqs)),
                n_tokens,
                base_score,
            )
        )
    return expected


def generate_sentences(seed, n):
    """Generate synthetic sentences that repeat a determiner-noun-verb pattern."""
    rng = random.Random(seed)
    return [
        " ".join(
            f"{tag}{int(rng.paretovariate(0.7))}" for tag in ["det", "Noun", "verb"] * 4
        )
        for _ in range(n)
    ]


def test_exchange_clustering_reaches_local_optimum():
    word_ids = np.random.default_rng(1).zipf(1.4, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, 1)), 1)

    def likelihood(assignments):
        return exchange.log_likelihood(
            exchange.class_transitions(bigrams, assignments, 3)
        )

    best = exchange.run_exchange_clustering(bigrams, 3)
    for word, new_class in np.ndindex(12, 3):
        assert (
            likelihood(np.where(np.arange(14) == word, new_class, best))
            <= likelihood(best) + 0.01
        )


def test_rare_words_cluster_by_part_of_speech_and_scores_match_reference(spark):
    train_texts = generate_sentences(1, 300) + [""]
    texts = generate_sentences(2, 20) + ["never seen det1", None]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        vocabulary = cluster_words(
            documents(spark, train_texts), n_classes=3, core_words=30
        )
    word_to_class = {
        bytes(r.word).decode(): r.word_class for r in vocabulary.table.collect()
    }
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert vocabulary.table.count() == len(word_to_class) == len(counts) - 1
    tag_class_counts = Counter(
        (word[0], word_class) for word, word_class in word_to_class.items()
    )
    top_pairs = tag_class_counts.most_common(3)
    assert {word_class for (_, word_class), _ in top_pairs} == {0, 1, 2}
    assert sum(n for _, n in top_pairs) > 0.95 * len(word_to_class)

    word_to_class[END_TOKEN] = END_TOKEN
    class_sequences = [
        [END_TOKEN, *map(word_to_class.get, tokens(text))] for text in train_texts
    ]
    bigrams = Counter(
        pair for sequence in class_sequences for pair in pairwise(sequence)
    )
    class_counts = Counter(map(word_to_class.get, counts.elements()))
    n_types = Counter(word_to_class.values())
    oov_prob = (list(counts.values()).count(1) + 1) / (counts.total() + 2)

    def probability(prev_word, word):
        if word not in word_to_class:
            return oov_prob / (len(counts) + 1)
        a = word_to_class.get(prev_word)
        b = word_to_class[word]
        transition = (bigrams[a, b] + 100 * class_counts[b] / counts.total()) / (
            class_counts[a] + 100
        )
        return (
            (1 - oov_prob)
            * transition
            * (counts[word] - 0.5)
            / (class_counts[b] - 0.5 * n_types[b])
        )

    assert oov_prob + sum(
        probability("det1", word) for word in counts
    ) == pytest.approx(1)
    expected = [
        (
            n,
            sum(
                math.log10(probability(*pair))
                for pair in pairwise([END_TOKEN, *tokens(text)])
            ),
        )
        for n, text in enumerate(texts)
    ]
    encoded = class_lm.encode(
        documents(spark, train_texts), vocabulary, broadcast_words=10
    )
    model = class_lm.ClassModel.from_encoded(vocabulary, encoded)
    for limit in (0, 1000):
        encoded = class_lm.encode(
            documents(spark, texts), vocabulary, broadcast_words=limit
        )
        assert_rows_equal(
            model.score_encoded(encoded).select("doc_id", "score"), expected
        )


def test_class_model_outperforms_unigram_baseline_on_held_out_data(
    spark, sample, sample_rows
):
    scored = jobs.score_perplexity(spark, sample).collect()
    expected = unigram_rows(
        sample_rows, lambda key: zlib.crc32(str(key).encode()) % 7 == 2
    )
    assert_rows_equal([row[:6] for row in scored], expected)
    assert (
        np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.85
    )


@pytest.mark.parametrize("learn_below", [12, -(2**63)])
def test_edge_case_scores_are_finite_even_without_training_data(odd, learn_below):
    scored = class_lm.score_corpus(
        odd, col("doc_id") >= learn_below, n_classes=4
    ).collect()
    expected = unigram_rows(
        edge_case_rows(), lambda key: key is None or key >= learn_below
    )
    assert_rows_equal([row[:6] for row in scored], expected)
    assert all(-math.inf < row.score < 0 < row.perplexity for row in scored)


def test_empty_input_returns_no_rows(empty):
    assert class_lm.ClassModel.fit(empty).score(empty).collect() == []
