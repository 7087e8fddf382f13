CASE WHEN count(value) = count(*) THEN sum(value) END
