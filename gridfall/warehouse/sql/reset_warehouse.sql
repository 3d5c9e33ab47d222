-- The size of each table before and after a reset.
SELECT layer || '.' || relation AS relation, row_count AS rows_before, 0::BIGINT AS rows_after
FROM create_warehouse
WHERE kind = 'table'
