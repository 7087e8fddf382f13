SELECT 'labelled' AS layout, *, NULL::VARCHAR AS filler FROM output_ag
UNION ALL SELECT 'anonymous', *, NULL FROM output_anonymous
UNION ALL SELECT 'legacy', * EXCLUDE i2, i2 FROM output_legacy
