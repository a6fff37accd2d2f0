SELECT * FROM {{ingest_csv_files}}
