-- The scores of the relation texts(id, text, rule_off).
WITH valued AS {token_values}
SELECT * FROM {summed_values}
