"""Shared fixtures for the Spark session and sample archives."""

import os
import time
from pathlib import Path

import pytest

from moodline.operators import tuning
from moodline.session import build_session
from tests.awkward import write_edge_case_archive
from tests.support import LEXICON, RULE_WORDS, append_to_archive


@pytest.fixture(scope="session")
def spark():
    """Create a session with a half-hour UTC offset and DST to catch time zone dependencies."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Return the path to a sample archive of about 10,000 posts."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Create a small archive of edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(folder, seed=7)
    return str(folder)


@pytest.fixture
def archive(spark, tmp_path) -> Path:
    """Create an archive with only a small lexicon and rule words; tests add the other tables."""
    folder = tmp_path / "archive"
    append_to_archive(
        folder, "lexicon", [{"token": t, "valence": v} for t, v in LEXICON.items()]
    )
    append_to_archive(
        folder, "rule_words", [{"token": t, "kind": k} for t, k in RULE_WORDS.items()]
    )
    return folder


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for a job's output tables and checkpoint."""
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Set the broadcast row threshold to zero so that every non-empty table exceeds it."""
    monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", 0)
