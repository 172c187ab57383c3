SELECT avg(mttd_minutes) AS mttd_minutes, avg(mttr_minutes) AS mttr_minutes
FROM fact_incidents WHERE opened_at IS NOT NULL
