-- The tenants that the saved drill-through lists cover.
SELECT printf('tn-%03d', unnest(generate_series(1, 12))) AS tenant_id
