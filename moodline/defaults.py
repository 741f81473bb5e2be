"""Default filter, topic and timing settings for the monitor."""

from datetime import timedelta

TERM = "happy"
LANGUAGE = "en"
CHARSET = "utf-8"

# Topics for post text, sentiment scores and windowed averages.
TEXT_TOPIC = "tweet"
SCORE_TOPIC = "sentiment"
AVERAGE_TOPIC = "average"

WINDOW = timedelta(seconds=2)
BATCH_INTERVAL = timedelta(seconds=1)
