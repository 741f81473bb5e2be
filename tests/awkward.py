"""Generate a small archive of edge cases: nulls, duplicates, ties, cycles and boundary values."""

import json
import random

from tests.support import (
    LEXICON,
    RULE_WORDS,
    at,
    append_to_archive,
    make_post,
    make_raw_line,
    record,
    make_status_line,
    make_terms,
)

# All texts and malformed values below are synthetic test data.
TEXT_FRAGMENTS = [
    *LEXICON,
    *RULE_WORDS,
    *"happy happy #happy Happy! HAPPY unhappy but BUT, GOOD (bad) sad. meh? ?? !!!".split(),
    *"tea tea #tea c++ c+++ a.b #sun #Sun #rain ##fog #a#b x#y #été 😀 😀happy 𝐀happy wow".split(),
    *["night market", "night  market", "\n", "\N{NBSP}", "\N{IDEOGRAPHIC SPACE}"],
]
TERMS = [
    "happy",
    "HAPPY",
    "tea",
    "#sun",
    "c++",
    "a.b",
    ":)",
    "😀",
    "sad",
    "night market",
    "",
]
CREATED_AT = ["Tue Feb 27 19:25:02 -0330 2024", "Fri Feb 30 00:00:00 +0000 2024", None]
VALUES = [
    None,
    b"",
    b"abc",
    b"NaN",
    b"1e999",
    b"\xff0.5",
    b"0,7",
    b" .5\n",
    b"+1",
    b"-0.25",
    b"7.",
]


def edge_case_text(rng):
    return " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 6, 9, 30])))


def edge_case_seconds(rng):
    """Return a random offset in seconds, clustered to produce ties and hit window boundaries."""
    return rng.randrange(30) * 3600 + rng.choice(
        [0, 0, 1.999999, 2, 10, 30, 60, 600, 3599.5]
    )


def edge_case_posts(rng):
    for post_id in range(600):
        seconds = edge_case_seconds(rng)
        row = make_post(
            post_id,
            rng.choice(
                [edge_case_text(rng)] * 7 + ["so happy", "bad sad tea #rain", None]
            ),
            ts=rng.choice([at(seconds)] * 15 + [None]),
            received_at=at(seconds + rng.choice([-1, 0, 0, 2, 12, 12.000001, 90000])),
            lang=rng.choice(["en"] * 12 + ["EN", "es", "", None]),
            author_id=rng.choice([None, 1, 1, 1, rng.randrange(30)]),
            followers=rng.choice([None, 0, 5, 2**62]),
            reply_to=rng.choice([None, None, post_id, post_id - 1, rng.randrange(650)]),
            repost_of=rng.choice([None, None, None, rng.randrange(650)]),
        )
        yield from [row] * rng.choice([1] * 8 + [2, 5])


def edge_case_log(rng, topic, make_value):
    for offset in rng.sample(range(2**20 - 300, 2**20 + 300), 400) + [
        0,
        2**41,
        2**41 + 1,
    ]:
        topic_name = rng.choice([topic, topic, f"{topic}_b", topic.upper()])
        row = record(
            topic_name, offset, make_value(), edge_case_seconds(rng), rng.randrange(2)
        )
        yield from [row] * rng.choice([1] * 8 + [2, 5])


def edge_case_lines(rng):
    invalid_lines = [
        None,
        "",
        " \t",
        "[]",
        "17",
        "<html>",
        '{"id":1,"text":"happy"',
        '{"limit":{}}',
        "{}",
    ]
    for line_id in range(300):
        post_id = rng.randrange(150)
        seconds = edge_case_seconds(rng)
        fields = {
            "id": post_id,
            "lang": rng.choice(["en", "en", "fr", None]),
            "timestamp_ms": rng.choice(["1709078400123", "n/a", None]),
            "created_at": CREATED_AT[line_id % 3],
            "user": rng.choice([None, {"id": 4, "followers_count": line_id}]),
        }
        deletion = json.dumps({"delete": {"status": {"id": post_id}}})
        status = make_status_line(line_id, edge_case_text(rng), seconds, **fields)
        non_status = make_raw_line(
            line_id, rng.choice([deletion, rng.choice(invalid_lines)]), seconds
        )
        yield rng.choice([status, status, status, non_status])


def write_edge_case_archive(folder, seed):
    """Write all archive tables with random rows generated from ``seed``."""
    rng = random.Random(seed)

    def random_score():
        return rng.choice([rng.choice(VALUES), 0.4, 0.5, *[round(rng.random(), 3)] * 4])

    def random_text():
        return rng.choice([rng.choice(VALUES), *[edge_case_text(rng)] * 4])

    def random_timestamp():
        return at(edge_case_seconds(rng))

    tables = {
        "posts": edge_case_posts(rng),
        "status_lines": edge_case_lines(rng),
        "text_messages": edge_case_log(rng, "tweet", random_text),
        "score_messages": edge_case_log(rng, "sentiment", random_score),
        "average_messages": edge_case_log(rng, "average", random_score),
        "lexicon": [
            {"token": token, "valence": value} for token, value in LEXICON.items()
        ],
        "rule_words": [
            {"token": token, "kind": kind} for token, kind in RULE_WORDS.items()
        ],
        "tracked_terms": make_terms(*TERMS),
        "viewer_sessions": [
            {
                "session_id": n,
                "connected_at": random_timestamp(),
                "disconnected_at": random_timestamp() if n % 5 else None,
            }
            for n in range(60)
        ],
        "post_labels": [
            {"post_id": n, "polarity": rng.choice([-1, 0, 1, None]), "fold": fold}
            for n, fold in enumerate(rng.choices(["train", "test"], k=620))
        ],
        "lexicon_edits": [
            {"edit_id": n, "edited_at": at(n % 3), "token": token, "valence": value}
            for n, (token, value) in enumerate(
                [
                    ("wow", 1.0),
                    ("sad", None),
                    (":)", None),
                    ("wow", 2.0),
                    ("sad.", 3.0),
                    ("x", 1.0),
                ]
            )
        ],
        "documents": [
            {"doc_id": n, "text": edge_case_text(rng) if n % 9 else None, "lang": "en"}
            for n in range(60)
        ],
    }
    for name, rows in tables.items():
        append_to_archive(folder, name, rows)
