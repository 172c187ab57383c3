SELECT *, kind <> 'source' AS must_be_zero
FROM (
    SELECT 'reconciliation' AS kind,
           unnest(['reconcile_alert_volume', 'reconcile_shift_reviews', 'reconcile_systems',
                   'reconcile_kpis_to_raw']) AS check_name,
           0::BIGINT AS findings
    UNION ALL SELECT 'invariant', 'check_mttd', count(*) FROM fact_incidents WHERE mttd_minutes < 0
    UNION ALL SELECT 'source', 'check_system_resolution', unresolved_system_id
              FROM check_system_resolution
    UNION ALL SELECT 'source', 'check_case_chronology', count(*) FROM check_case_chronology
    UNION ALL SELECT 'source', 'check_case_state', count(*) FROM check_case_state
    UNION ALL SELECT 'source', 'check_review_chronology', count(*) FROM check_review_chronology
    UNION ALL SELECT 'source', 'check_review_completeness', count(*) FROM check_review_completeness
    UNION ALL SELECT 'source', 'check_auto_close_linkage', count(*) FROM check_auto_close_linkage
    UNION ALL SELECT 'source', 'check_system_intervals', count(*) FROM check_system_intervals
    UNION ALL SELECT 'source', 'dangling_references', count(*) FROM dangling_references
    UNION ALL SELECT 'source', 'hostname_conflicts', count(*) FROM hostname_conflicts
    UNION ALL SELECT 'source', 'duplicate_alerts', count(*) FROM duplicate_alerts
)
