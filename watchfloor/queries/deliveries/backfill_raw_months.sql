SELECT * EXCLUDE (payload, outcome), sha256(payload) AS payload_sha256, outcome FROM backfilled_records
