"""Query plan properties that determine whether jobs scale on a cluster."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from moodline.catalog import jobs
from moodline.operators.audits import audit_offsets
from moodline.operators.copies import with_text_features
from moodline.operators.matching import TermMatcher, filter_tracked_posts
from moodline.operators.ordered import top_k
from moodline.operators.terms import scored_matches
from moodline.operators.tuning import broadcast_if_small, join_salted, prefilter_by_keys
from moodline.operators.windows import window_means
from moodline.session import default_settings, shared_folder, work_folder
from moodline.sources.archive import Archive
from moodline.streaming.runner import RunConfig
from tests.support import append_to_archive, make_post


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan_text):
    """Return the set of column names for each shuffle in a formatted plan."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan):
    plan_text = plan(jobs()["filter_track"](spark, sample))
    assert "EqualTo(lang,en)" in plan_text
    assert "struct<post_id:bigint,ts:timestamp,lang:string,text:string>" in plan_text
    assert not shuffled_columns(plan_text)


def test_timeline_shuffles_only_partial_aggregates(spark, sample, plan):
    archive = Archive(spark, sample)
    means = window_means(
        archive.scorer().score(filter_tracked_posts(archive.table("posts")))
    )
    assert shuffled_columns(plan(means)) == [{"window", "count", "sum"}]


def test_term_matching_does_not_shuffle_text(spark, sample, plan):
    archive = Archive(spark, sample)
    matches = scored_matches(
        archive.table("posts"), archive.scorer(), archive.matcher(), "ts"
    )
    assert shuffled_columns(plan(matches)) == [{"post_id", "term_id", "ts", "compound"}]


def test_non_broadcast_term_join_avoids_text_shuffle_and_scores_once(
    spark, sample, plan
):
    archive = Archive(spark, sample)
    matcher = TermMatcher(archive.table("tracked_terms"), max_broadcast_rows=1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            scored_matches(archive.table("posts"), archive.scorer(), matcher, "ts")
        )
    assert "text" not in set.union(*shuffled_columns(plan_text))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan_text)) == 1


def test_non_broadcast_label_join_avoids_text_shuffle(spark, sample, plan, request):
    archive = Archive(spark, sample)
    score = archive.scorer().score
    request.getfixturevalue("no_broadcasts")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            with_text_features(
                archive.table("post_labels"), archive.table("posts"), score
            )
        )
    assert "text" not in set.union(*shuffled_columns(plan_text))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan_text)) == 1


def test_offset_audit_shuffles_and_sorts_records_once(spark, sample, plan):
    plan_text = plan(jobs()["topic_offset_audit"](spark, sample))
    record_shuffle, *summary_shuffles = shuffled_columns(plan_text)
    assert record_shuffle == {"log_name", "topic", "partition_no", "msg_offset", "ts"}
    assert all("n_gaps" in columns for columns in summary_shuffles)
    assert len(re.findall(r"\(\d+\) Sort\n", plan_text)) == 1 + len(summary_shuffles)


def test_offset_audit_splits_hot_partition_by_offset_range(spark, plan):
    df = spark.range(200_000).selectExpr(
        "0 AS key", "id AS msg_offset", "timestamp(id) AS ts"
    )
    audit = audit_offsets(df, ["key"])
    assert re.search(r"hashpartitioning\(.*shiftright\(msg_offset", plan(audit))
    assert audit.collect() == [(0, 200_000, 0, 0, 199_999, 0, 0, 0)]


def test_offset_audit_aggregates_duplicates_before_shuffle(spark, plan):
    offset_expr = "if(id < 100, id, 7) AS msg_offset"
    df = spark.range(100_000).selectExpr("0 AS key", offset_expr, "timestamp(0) AS ts")
    audit = audit_offsets(df, ["key"])
    assert {"msg_offset", "count", "min"} <= shuffled_columns(plan(audit))[0]
    assert audit.collect() == [(0, 100, 99_900, 0, 99, 0, 0, 0)]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10)
    filtered_df = prefilter_by_keys(spark.range(100_000), keys_df, "id", max_rows=1)
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 11_000


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, settings):
        joined = join_salted(
            skewed_df, spark.range(8500).toDF("key"), "key", spread_by="id"
        )
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8500 and max(partition_sizes) < 4000


def test_score_filter_does_not_evaluate_udf_twice(spark, sample, plan):
    archive = Archive(spark, sample)
    scored = archive.scorer().score(archive.table("posts"))
    plan_text = plan(scored.filter("compound < 0 AND lang = 'en'"))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan_text)) == 1
    assert "EqualTo(lang,en)" in plan_text


@pytest.mark.parametrize(("n_files", "is_spread"), [(1, True), (12, False)])
def test_texts_are_repartitioned_only_when_scan_parallelism_is_low(
    spark, archive, plan, n_files, is_spread
):
    rng = random.Random(1)
    for _ in range(n_files):
        append_to_archive(
            archive,
            "posts",
            [make_post(n, rng.randbytes(500).hex()) for n in range(2400 // n_files)],
        )
    assert bool(shuffled_columns(plan(Archive(spark, archive).texts()))) == is_spread


def test_top_k_applies_partial_limit_before_shuffle(spark, plan):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    assert re.search(r"row_number\(\), 3, Partial", plan(top_k(df, ["key"], ["id"], 3)))


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, plan, max_rows, is_broadcast):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in plan(joined)) == is_broadcast


def session_stub(master, settings):
    context = SimpleNamespace(
        master=master, defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_work_folder_uses_cluster_checkpoint_dir():
    cluster_session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(cluster_session, "job").startswith(
        "hdfs:///shared/moodline/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub(master, {}))


def test_state_partition_count_is_not_limited_by_initial_cluster_size():
    assert RunConfig("state").partitions(session_stub("yarn", {})) == 256
    assert (
        RunConfig("state").partitions(
            session_stub("yarn", {"spark.sql.shuffle.partitions": "9"})
        )
        == 9
    )
    assert (
        RunConfig("state", state_partitions=40).partitions(session_stub("local[2]", {}))
        == 40
    )
