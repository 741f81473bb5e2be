-- The log of texts, decoded.
WITH log AS (SELECT * FROM text_messages) SELECT * FROM {record_values}
