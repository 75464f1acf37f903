SELECT row_number() OVER (ORDER BY created_at DESC, record_id DESC)::INT AS pos, * FROM run_history QUALIFY pos <= 10
