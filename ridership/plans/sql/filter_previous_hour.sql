SELECT * FROM recognize_result WHERE createTime >= TIMESTAMPTZ '2025-03-20 10:00:00+00' AND createTime < TIMESTAMPTZ '2025-03-20 11:00:00+00'
