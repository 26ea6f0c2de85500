SELECT * FROM {{ingest_log_tree}}
