WITH spans AS (
    SELECT tenant_id, opened_at::DATE AS opened_on,
           if(closed_at >= opened_at, closed_at::DATE, NULL) AS closed_on
    FROM stg_cases WHERE opened_at IS NOT NULL
), daily AS (
    SELECT *, unnest((SELECT generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY)
                      FROM spans))::DATE AS backlog_date
    FROM spans
)
SELECT tenant_id, backlog_date,
       count(*) FILTER (opened_on = backlog_date) AS opened,
       count(*) FILTER (closed_on = backlog_date) AS closed,
       count(*) FILTER (opened_on <= backlog_date) - count(*) FILTER (closed_on <= backlog_date)
           AS open_at_day_end
FROM daily GROUP BY tenant_id, backlog_date
