SELECT * FROM {ingest_games}
