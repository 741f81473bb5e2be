-- The log of means, parsed.
WITH log AS (SELECT * FROM average_messages) SELECT * FROM {record_values}
