WITH members AS (
    SELECT source_case_id,
           unnest(map_entries((payload -> 'modification_history')::MAP(VARCHAR, JSON))) AS member
    FROM dfir_iris_cases
), entries AS (
    SELECT source_case_id,
           make_timestamp((member.key::DECIMAL(24, 6) * 1000000)::BIGINT) AS entry_at,
           row_number() OVER (PARTITION BY source_case_id ORDER BY entry_at, member.key) AS entry_number,
           member.value ->> 'user' AS user_name,
           member.value ->> 'action' AS action
    FROM members
)
SELECT source_case_id, tenant_id, entry_number, entry_at, user_name, action
FROM dfir_iris_cases LEFT JOIN entries USING (source_case_id)
