SELECT 'rabbitMQ_agePercentOfHour' AS exchange, 'agePercentOfHour' AS routing_key, to_json({'time_day': t.time_day, 'time_hour': t.time_hour, 'peopleNum': t.peopleNum, 'zeroAndSixPercent': t.zeroAndSixPercent, 'sixAndTwelvePercent': t.sixAndTwelvePercent, 'twelveAndEighteenPercent': t.twelveAndEighteenPercent, 'eighteenAndTwentyFivePercent': t.eighteenAndTwentyFivePercent, 'twentyFiveAndFortyPercent': t.twentyFiveAndFortyPercent, 'fortyAndFiftyFivePercent': t.fortyAndFiftyFivePercent, 'fiftyFivePercent': t.fiftyFivePercent}) AS body FROM (SELECT time_day, time_hour, peopleNum, COALESCE(CAST(CASE WHEN (zeroAndSixNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(zeroAndSixNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS zeroAndSixPercent, COALESCE(CAST(CASE WHEN (sixAndTwelveNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(sixAndTwelveNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS sixAndTwelvePercent, COALESCE(CAST(CASE WHEN (twelveAndEighteenNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(twelveAndEighteenNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS twelveAndEighteenPercent, COALESCE(CAST(CASE WHEN (eighteenAndTwentyFiveNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(eighteenAndTwentyFiveNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS eighteenAndTwentyFivePercent, COALESCE(CAST(CASE WHEN (twentyFiveAndFortyNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(twentyFiveAndFortyNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS twentyFiveAndFortyPercent, COALESCE(CAST(CASE WHEN (fortyAndFiftyFiveNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(fortyAndFiftyFiveNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS fortyAndFiftyFivePercent, COALESCE(CAST(CASE WHEN (fiftyFiveNum < 0) <> (peopleNum < 0) THEN -1 ELSE 1 END * ((200 * abs(CAST(fiftyFiveNum AS HUGEINT)) + abs(CAST(peopleNum AS HUGEINT))) // NULLIF(2 * abs(CAST(peopleNum AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) AS fiftyFivePercent FROM (SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, CAST(sum(peopleNum) AS BIGINT) AS peopleNum, CAST(sum(zeroAndSix) AS BIGINT) AS zeroAndSixNum, CAST(sum(sixAndTwelve) AS BIGINT) AS sixAndTwelveNum, CAST(sum(twelveAndEighteen) AS BIGINT) AS twelveAndEighteenNum, CAST(sum(eighteenAndTwentyFive) AS BIGINT) AS eighteenAndTwentyFiveNum, CAST(sum(twentyFiveAndForty) AS BIGINT) AS twentyFiveAndFortyNum, CAST(sum(fortyAndFiftyFive) AS BIGINT) AS fortyAndFiftyFiveNum, CAST(sum(fiftyFive) AS BIGINT) AS fiftyFiveNum FROM (SELECT *, zeroAndSix + sixAndTwelve + twelveAndEighteen + eighteenAndTwentyFive + twentyFiveAndForty + fortyAndFiftyFive + fiftyFive AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END AS zeroAndSix, CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END AS sixAndTwelve, CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END AS twelveAndEighteen, CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END AS eighteenAndTwentyFive, CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END AS twentyFiveAndForty, CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END AS fortyAndFiftyFive, CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END AS fiftyFive FROM (SELECT *, string_split(result, ',') AS t FROM (SELECT * FROM recognize_result WHERE createTime >= TIMESTAMPTZ '2025-03-20 10:00:00+00' AND createTime < TIMESTAMPTZ '2025-03-20 11:00:00+00') WHERE task = 'age') s) d WHERE createTime IS NOT NULL AND zeroAndSix IS NOT NULL AND sixAndTwelve IS NOT NULL AND twelveAndEighteen IS NOT NULL AND eighteenAndTwentyFive IS NOT NULL AND twentyFiveAndForty IS NOT NULL AND fortyAndFiftyFive IS NOT NULL AND fiftyFive IS NOT NULL) o GROUP BY 1, 2) t) t
