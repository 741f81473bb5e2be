-- The log of scores, parsed.
WITH log AS (SELECT * FROM score_messages) SELECT * FROM {record_values}
