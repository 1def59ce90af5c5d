SELECT createTime, task, result FROM recognize_result
