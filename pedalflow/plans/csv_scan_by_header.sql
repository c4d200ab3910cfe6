SELECT * FROM upload_records
