"""End-to-end tests that every pipeline stage is reflected in the packed sequences."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodline.llm import jobs
from moodline.session import stage
from tests.llm.corpus import SCHEMA, generate_text


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The email address is synthetic.
    pii_text = f"{generate_text(1, 59)} ann@mail.example.org"
    texts = {
        "a": [generate_text(n, 60) for n in range(2, 6)],
        "b": [generate_text(6, 60)],
        "c": [pii_text],
    }
    texts["c"] += [pii_text.capitalize(), "too short", generate_text(7, 60).upper()]
    text_source_pairs = [(text, source) for source in texts for text in texts[source]]
    rows = [
        (n, text, "en", source, len(text))
        for n, (text, source) in enumerate(text_source_pairs)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert (doc_counts[4], doc_counts[5], doc_counts.total()) == (2, 3, 6) and max(
        doc_counts
    ) == 5
    ids = {
        position: token
        for piece in pieces
        if piece.doc_id == 5
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    }
    text = Tokenizer.from_file(jobs.tokenizer_file()).decode(
        [ids[n] for n in range(len(ids) - 1)]
    )
    assert text == f"{generate_text(1, 59)} [EMAIL]"


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, odd, empty, name, apply):
    result = stage(apply(spark, odd, ""))
    assert result.count() > 0
    assert name == "packing" or result.dtypes == odd.dtypes
    assert stage(apply(spark, empty, "")).count() == 0
