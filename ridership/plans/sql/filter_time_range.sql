SELECT * FROM recognize_result WHERE createTime >= TIMESTAMPTZ '2025-03-10 08:00:00+00' AND createTime < TIMESTAMPTZ '2025-03-10 09:00:00+00'
