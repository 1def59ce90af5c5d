SELECT * FROM recognize_result WHERE task = 'gender'
