SELECT *, monitored_to IS NULL AS still_monitored FROM stg_systems
