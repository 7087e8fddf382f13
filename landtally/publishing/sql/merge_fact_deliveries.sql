WITH $merged_facts
SELECT * FROM merged
