SELECT record_id, min(storeTime) AS first_store FROM recognize_result GROUP BY record_id
