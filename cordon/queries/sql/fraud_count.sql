SELECT count(fraud_reason) AS fraud_count FROM classified
