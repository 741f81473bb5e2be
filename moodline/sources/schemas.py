"""Explicit schemas for the archive tables. Schema inference is never used."""

POST_SCHEMA = """
    post_id bigint, ts timestamp, lang string, text string, author_id bigint, followers bigint,
    reply_to bigint, repost_of bigint, received_at timestamp"""

FEED_LINE_SCHEMA = "line_id bigint, received_at timestamp, payload string"

# Headers hold record provenance; the column is null for logs captured without headers.
RECORD_SCHEMA = """
    topic string, partition_no bigint, msg_offset bigint, ts timestamp,
    msg_key binary, msg_value binary, headers map<string, string>"""

LEXICON_SCHEMA = "token string, valence double"
RULE_WORDS_SCHEMA = "token string, kind string"

TABLE_SCHEMAS = {
    "posts": POST_SCHEMA,
    "status_lines": FEED_LINE_SCHEMA,
    "text_messages": RECORD_SCHEMA,
    "score_messages": RECORD_SCHEMA,
    "average_messages": RECORD_SCHEMA,
    "viewer_sessions": "session_id bigint, connected_at timestamp, disconnected_at timestamp",
    "post_labels": "post_id bigint, polarity int, fold string",
    "lexicon": LEXICON_SCHEMA,
    "rule_words": RULE_WORDS_SCHEMA,
    "idioms": "phrase string, valence double",
    "lexicon_edits": "edit_id bigint, edited_at timestamp, token string, valence double",
    "tracked_terms": "term_id bigint, term string",
    "documents": "doc_id bigint, text string, lang string",
}
