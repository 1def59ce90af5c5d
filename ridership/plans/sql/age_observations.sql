SELECT createTime, peopleNum, zeroAndSix, sixAndTwelve, twelveAndEighteen, eighteenAndTwentyFive, twentyFiveAndForty, fortyAndFiftyFive, fiftyFive FROM (SELECT *, zeroAndSix + sixAndTwelve + twelveAndEighteen + eighteenAndTwentyFive + twentyFiveAndForty + fortyAndFiftyFive + fiftyFive AS peopleNum FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END AS zeroAndSix, CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END AS sixAndTwelve, CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END AS twelveAndEighteen, CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END AS eighteenAndTwentyFive, CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END AS twentyFiveAndForty, CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END AS fortyAndFiftyFive, CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END AS fiftyFive FROM (SELECT *, string_split(result, ',') AS t FROM recognize_result WHERE task = 'age') s) d WHERE createTime IS NOT NULL AND zeroAndSix IS NOT NULL AND sixAndTwelve IS NOT NULL AND twelveAndEighteen IS NOT NULL AND eighteenAndTwentyFive IS NOT NULL AND twentyFiveAndForty IS NOT NULL AND fortyAndFiftyFive IS NOT NULL AND fiftyFive IS NOT NULL) o
