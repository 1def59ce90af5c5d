SELECT time_day, time_hour, CASE WHEN zeroAndSixNum = 0 AND sixAndTwelveNum = 0 AND twelveAndEighteenNum = 0 AND eighteenAndTwentyFiveNum = 0 AND twentyFiveAndFortyNum = 0 AND fortyAndFiftyFiveNum = 0 AND fiftyFiveNum = 0 THEN NULL ELSE CASE WHEN zeroAndSixNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'zeroAndSix' WHEN sixAndTwelveNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'sixAndTwelve' WHEN twelveAndEighteenNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'twelveAndEighteen' WHEN eighteenAndTwentyFiveNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'eighteenAndTwentyFive' WHEN twentyFiveAndFortyNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'twentyFiveAndForty' WHEN fortyAndFiftyFiveNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'fortyAndFiftyFive' WHEN fiftyFiveNum = greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) THEN 'fiftyFive' END END AS band, CASE WHEN zeroAndSixNum = 0 AND sixAndTwelveNum = 0 AND twelveAndEighteenNum = 0 AND eighteenAndTwentyFiveNum = 0 AND twentyFiveAndFortyNum = 0 AND fortyAndFiftyFiveNum = 0 AND fiftyFiveNum = 0 THEN 0 ELSE greatest(zeroAndSixNum, sixAndTwelveNum, twelveAndEighteenNum, eighteenAndTwentyFiveNum, twentyFiveAndFortyNum, fortyAndFiftyFiveNum, fiftyFiveNum) END AS band_count FROM (SELECT strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day, ' ' || strftime(createTime AT TIME ZONE 'UTC', '%H') AS time_hour, CAST(sum(peopleNum) AS BIGINT) AS peopleNum, CAST(sum(zeroAndSix) AS BIGINT) AS zeroAndSixNum, CAST(sum(sixAndTwelve) AS BIGINT) AS sixAndTwelveNum, CAST(sum(twelveAndEighteen) AS BIGINT) AS twelveAndEighteenNum, CAST(sum(eighteenAndTwentyFive) AS BIGINT) AS eighteenAndTwentyFiveNum, CAST(sum(twentyFiveAndForty) AS BIGINT) AS twentyFiveAndFortyNum, CAST(sum(fortyAndFiftyFive) AS BIGINT) AS fortyAndFiftyFiveNum, CAST(sum(fiftyFive) AS BIGINT) AS fiftyFiveNum FROM (SELECT *, zeroAndSix + sixAndTwelve + twelveAndEighteen + eighteenAndTwentyFive + twentyFiveAndForty + fortyAndFiftyFive + fiftyFive AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END AS zeroAndSix, CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END AS sixAndTwelve, CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END AS twelveAndEighteen, CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END AS eighteenAndTwentyFive, CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END AS twentyFiveAndForty, CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END AS fortyAndFiftyFive, CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END AS fiftyFive FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'age') s) d WHERE createTime IS NOT NULL AND zeroAndSix IS NOT NULL AND sixAndTwelve IS NOT NULL AND twelveAndEighteen IS NOT NULL AND eighteenAndTwentyFive IS NOT NULL AND twentyFiveAndForty IS NOT NULL AND fortyAndFiftyFive IS NOT NULL AND fiftyFive IS NOT NULL) o GROUP BY 1, 2) t
