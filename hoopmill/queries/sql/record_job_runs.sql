SELECT run_id, league_id, dag_name, execution_date, start_time, end_time,
       trunc((epoch_us(end_time) - epoch_us(start_time)) / 1e6)::BIGINT AS duration_seconds,
       status, error_message, records_processed
FROM dag_runs
