SELECT delivery_id, feed, record_id, copies, reason IS NULL AS accepted, reason FROM screened_deliveries
