"""Reader for the archive, a directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodline.operators.matching import TermMatcher, filter_scorable_posts
from moodline.operators.scoring import Scorer
from moodline.sources import files, schemas
from moodline.sources.topics import TopicLog


@dataclass(frozen=True)
class Archive:
    """Reads the tables in :data:`moodline.sources.schemas.TABLE_SCHEMAS` from ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[name])
        return reader.parquet(files.escape_glob(self.path(name)))

    def has(self, name: str) -> bool:
        """Return whether a table exists in the archive."""
        return bool(files.glob(self.spark, str(self.folder), f"{name}.parquet"))

    def texts(self, name: str = "posts") -> DataFrame:
        """Read a table for text parsing or scoring, repartitioning if needed to use idle cores."""
        return files.spread(self.table(name), self.path(name))

    def english_posts(self, *non_null_cols: str, spread: bool = True) -> DataFrame:
        """Return scorable English posts that have no nulls in ``non_null_cols``."""
        return filter_scorable_posts(
            self.texts() if spread else self.table("posts"), *non_null_cols
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table like :meth:`texts`, but as a stream that also picks up new files."""
        path = self.path(name)
        df = files.stream_parquet(
            self.spark, files.watch_pattern(path), schemas.TABLE_SCHEMAS[name]
        )
        return files.spread(df, path)

    def log(self, name: str) -> TopicLog:
        """Return a topic source backed by a table of captured records."""
        return TopicLog(self.spark, self.path(name))

    def scorer(self) -> Scorer:
        """Build a scorer from the archive's lexicon and rule words."""
        return Scorer(self.table("lexicon"), self.table("rule_words"))

    def matcher(self) -> TermMatcher:
        """Build a matcher for all tracked terms."""
        return TermMatcher(self.table("tracked_terms"))
