"""Tests for importance resampling: n-gram likelihood ratio weights and weighted sampling."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from moodline.llm import jobs
from moodline.llm.resampling import ImportanceModel, hashed_ngrams, resample
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_rows_equal


def ngrams(text):
    return [*text.split(), *pairwise(text.split())]


def test_weights_match_unhashed_ngram_models(spark):
    texts = ["a b a", "b a", "c c c", "", "a"]
    n_buckets = 2**16
    raw = Counter(g for t in texts for g in ngrams(t))
    target = Counter(ngrams(texts[0]))
    prior = 0.001 * n_buckets

    def log_ratio(ngram):
        raw_prob = (raw[ngram] + 1) / (raw.total() + n_buckets)
        return math.log(
            (target[ngram] + prior * raw_prob) / (target.total() + prior) / raw_prob
        )

    docs = documents(spark, texts)
    model = ImportanceModel.fit(
        docs, docs.filter("doc_id = 0"), hash_bits=16, prior=0.001
    )
    expected = [
        (n, math.fsum(map(log_ratio, ngrams(text)))) for n, text in enumerate(texts)
    ]
    assert_rows_equal(resample(docs, model, 2).select("doc_id", "log_weight"), expected)


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    log_ratios = np.zeros(256)
    log_ratios[hashed_ngrams(pa.array(["heavy"]), 8)[0]] = math.log(3)
    text = when(col("id") % 2 == 0, "heavy").otherwise("light")
    docs = spark.range(40_000).select(col("id").alias("doc_id"), text.alias("text"))
    sampled = resample(docs, ImportanceModel(log_ratios), 1000).filter("kept").collect()
    assert len(sampled) == 1000
    assert sum(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(750, abs=50)


def test_resampling_agrees_with_held_out_labels(spark, sample, tmp_path):
    labels = jobs.read_table(spark, sample, "labels")
    labels.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    result = jobs.resample_by_quality(spark, str(tmp_path))
    held_out = result.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.3, keep_rates


def test_edge_case_ranks_are_independent_of_partitioning(odd):
    model = ImportanceModel.fit(odd, odd.filter("doc_id = 9"))
    ranked = resample(odd, model, 5).collect()
    assert sorted(row.rank for row in ranked) == list(
        range(1, len(edge_case_rows()) + 1)
    )
    assert {row.log_weight for row in ranked if row.doc_id in (0, 1, 2)} == {0.0}
    assert_rows_equal(resample(odd.repartition(5), model, 5), ranked)


def test_empty_input_returns_uniform_weights_and_no_rows(odd, empty):
    model = ImportanceModel.fit(odd, empty)
    assert np.allclose(model.log_ratios, 0)
    assert resample(empty, model, 5).collect() == []
