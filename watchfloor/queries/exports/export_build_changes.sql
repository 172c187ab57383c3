WITH paired AS (
    SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.row_key, n.row_key) AS row_key,
           o.cells AS earlier, n.cells AS later
    FROM served_rows o FULL JOIN served_rows_after_merge n
      ON o.table_name = n.table_name AND o.row_key IS NOT DISTINCT FROM n.row_key
), compared AS (
    SELECT table_name, row_key, name, earlier ->> name AS was, later ->> name AS now,
           json_type(earlier -> name) = 'DOUBLE' AS rounded
    FROM (SELECT *, unnest(json_keys(earlier)) AS name FROM paired WHERE later IS NOT NULL)
), differing(table_name, row_key, change, changed_columns) AS (
    SELECT table_name, row_key, 'updated', list(name ORDER BY name)
    FROM (SELECT *, try_cast(was AS DOUBLE) AS a, try_cast(now AS DOUBLE) AS b FROM compared)
    WHERE was IS DISTINCT FROM now AND (rounded AND abs(a - b) <= 1e-9 * greatest(abs(a), abs(b))) IS NOT TRUE
    GROUP BY table_name, row_key
    UNION ALL
    SELECT table_name, row_key, if(earlier IS NULL, 'inserted', 'deleted'), []
    FROM paired WHERE earlier IS NULL OR later IS NULL
)
SELECT table_name, row_key[1] AS key_1, row_key[2] AS key_2, row_key[3] AS key_3, row_key[4] AS key_4,
       change, changed_columns
FROM differing
