SELECT record_id, createTime, task, result FROM recognize_result
