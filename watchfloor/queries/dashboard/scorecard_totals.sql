SELECT sum(true_positive_incidents)::BIGINT AS true_positive_incidents,
       sum(false_positives)::BIGINT AS false_positives,
       sum(automatically_closed_incidents)::BIGINT AS automatically_closed_incidents,
       sum(total_alert_volume)::BIGINT AS total_alert_volume,
       sum(systems_under_monitoring)::BIGINT AS systems_under_monitoring
FROM kpi_monthly
