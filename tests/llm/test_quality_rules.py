"""Tests for quality rules: parity with the reference SQL, short-circuiting and cost-based ordering."""

import duckdb
import pyarrow as pa
from pyspark.sql.functions import isnull, length, raise_error, when

from moodline.llm import jobs
from moodline.llm import quality_rules as quality
from moodline.llm.quality_rules import Measure, Profile, Rule
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, query


def test_sample_verdicts_match_sql_and_agree_with_labels(spark, sample):
    verdicts = jobs.quality_verdicts(spark, sample).collect()
    assert_rows_equal(verdicts, query(sample, jobs.QUALITY_VERDICTS_SQL).fetchall())
    labels = dict(
        jobs.read_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    labeled = [row for row in verdicts if row.doc_id in labels and row.n_words >= 50]
    assert sum(row.kept == labels[row.doc_id] for row in labeled) > 0.98 * len(labeled)


def test_edge_case_verdicts_match_sql(spark, tmp_path):
    texts = [text for _, text, *_ in edge_case_rows()] + [
        "a b c x a b c",
        "a a a",
        "a a a a",
    ]
    with_clashing_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table = duckdb.from_arrow(pa.table({"doc_id": range(len(texts)), "text": texts}))
    verdicts = jobs.quality_verdicts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert_rows_equal(
        verdicts, table.query("documents", jobs.QUALITY_VERDICTS_SQL).fetchall()
    )
    assert [row.n_repeat_words for row in verdicts[-3:]] == [6, 0, 4]
    assert verdicts[7].n_dup_lines == 1


def test_each_rule_rejects_text_that_violates_it(spark):
    valid_text = generate_text(1, 50)
    line = "an_endless_line_of_one_word_that_comes_again\n"
    text_by_rule = {
        None: valid_text,
        "too_short": generate_text(1, 49),
        "repetitive": f"{valid_text} {valid_text}",
        "symbols": valid_text.replace(" ", "# "),
        "few_letters": f"{valid_text} " + " ".join(map(str, range(1000, 1020))),
        "word_length": valid_text.replace(" ", "-and-so-forth "),
        "shouting": valid_text.upper(),
        "repeated_lines": line * 5 + valid_text,
    }
    result = quality.apply_cascade(
        documents(spark, text_by_rule.values()), quality.RULES
    )
    assert [row.rejected_by for row in result.orderBy("doc_id").collect()] == list(
        text_by_rule
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    def raise_if_short(text):
        return when(length(text) < 10, raise_error("reached")).otherwise(0)

    later_rule = Rule(
        "later", (Measure("costly", raise_if_short),), lambda value: value > 0
    )
    docs = documents(spark, ["hi", generate_text(1, 60)])
    result = quality.apply_cascade(docs, [quality.TOO_SHORT, later_rule])
    assert [row.doc_id for row in result.filter("kept").collect()] == [1]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    cheap, expensive, overlapping = (
        Measure(name, length) for name in ("cheap", "dear", "twin")
    )
    measure_by_rule = {
        "overlapping": overlapping,
        "broad": expensive,
        "free_rider": expensive,
        "quick": cheap,
    }
    rules = [
        Rule(name, (measure,), isnull) for name, measure in measure_by_rule.items()
    ]
    failure_counts = {
        "quick overlapping": 30,
        "overlapping": 1,
        "broad": 60,
        "free_rider": 1,
    }
    failures = {frozenset(names.split()): n for names, n in failure_counts.items()}
    profile = Profile({"cheap": 1, "twin": 2, "dear": 10}, failures)
    order = [rule.name for rule in profile.order(rules)]
    assert order == ["quick", "broad", "free_rider", "overlapping"]
    assert profile.order(rules, known=[expensive])[0].name == "broad"


def test_filter_preserves_passing_documents_including_duplicates(odd):
    filtered = quality.filter_by_quality(odd)
    assert filtered.dtypes == odd.dtypes
    expected = [8, 9, 10, 11, 100, 100, None, None, -(2**63), 2**63 - 1]
    assert_rows_equal(
        filtered.select("doc_id", "kept"), [(doc_id, "theirs") for doc_id in expected]
    )


def test_empty_input_returns_no_rows(empty):
    assert quality.check_quality(empty).collect() == []
