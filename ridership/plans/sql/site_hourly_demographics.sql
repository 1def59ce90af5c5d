WITH placed AS (
  SELECT r.task, string_split(r.result, ',') AS t,
    strftime(r.createTime AT TIME ZONE 'UTC', '%Y-%m-%d') AS time_day,
    ' ' || strftime(r.createTime AT TIME ZONE 'UTC', '%H') AS time_hour,
    (SELECT i.site FROM camera_installs i
      WHERE i.cameraId = r.cameraId AND i.installed_at <= r.createTime
        AND (i.removed_at IS NULL OR i.removed_at > r.createTime)
      ORDER BY i.installed_at DESC, i.install_id DESC LIMIT 1) AS site
  FROM recognize_result r WHERE r.createTime IS NOT NULL AND r.task IN ('gender', 'age')
), gender AS (
  SELECT site, time_day, time_hour, CAST(sum(m) AS BIGINT) AS m, CAST(sum(f) AS BIGINT) AS f, CAST(sum(m + f) AS BIGINT) AS p
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END AS m, CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END AS f FROM placed WHERE task = 'gender')
  WHERE m IS NOT NULL AND f IS NOT NULL GROUP BY ALL
), age AS (
  SELECT site, time_day, time_hour, CAST(sum(zeroAndSix) AS BIGINT) AS zeroAndSix, CAST(sum(sixAndTwelve) AS BIGINT) AS sixAndTwelve, CAST(sum(twelveAndEighteen) AS BIGINT) AS twelveAndEighteen, CAST(sum(eighteenAndTwentyFive) AS BIGINT) AS eighteenAndTwentyFive, CAST(sum(twentyFiveAndForty) AS BIGINT) AS twentyFiveAndForty, CAST(sum(fortyAndFiftyFive) AS BIGINT) AS fortyAndFiftyFive, CAST(sum(fiftyFive) AS BIGINT) AS fiftyFive,
    CAST(sum(zeroAndSix + sixAndTwelve + twelveAndEighteen + eighteenAndTwentyFive + twentyFiveAndForty + fortyAndFiftyFive + fiftyFive) AS BIGINT) AS p
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END AS zeroAndSix,
    CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END AS sixAndTwelve,
    CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END AS twelveAndEighteen,
    CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END AS eighteenAndTwentyFive,
    CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END AS twentyFiveAndForty,
    CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END AS fortyAndFiftyFive,
    CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END AS fiftyFive FROM placed WHERE task = 'age')
  WHERE zeroAndSix IS NOT NULL AND sixAndTwelve IS NOT NULL AND twelveAndEighteen IS NOT NULL AND eighteenAndTwentyFive IS NOT NULL AND twentyFiveAndForty IS NOT NULL AND fortyAndFiftyFive IS NOT NULL AND fiftyFive IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(g.site, a.site) AS site, COALESCE(g.time_day, a.time_day) AS time_day, COALESCE(g.time_hour, a.time_hour) AS time_hour,
  g.p AS gender_people, a.p AS age_people,
  CASE WHEN g.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (g.m < 0) <> (g.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(g.m AS HUGEINT)) + abs(CAST(g.p AS HUGEINT))) // NULLIF(2 * abs(CAST(g.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS malePercent,
  CASE WHEN g.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (g.f < 0) <> (g.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(g.f AS HUGEINT)) + abs(CAST(g.p AS HUGEINT))) // NULLIF(2 * abs(CAST(g.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS femalePercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.zeroAndSix < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.zeroAndSix AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS zeroAndSixPercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.sixAndTwelve < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.sixAndTwelve AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS sixAndTwelvePercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.twelveAndEighteen < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.twelveAndEighteen AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS twelveAndEighteenPercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.eighteenAndTwentyFive < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.eighteenAndTwentyFive AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS eighteenAndTwentyFivePercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.twentyFiveAndForty < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.twentyFiveAndForty AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS twentyFiveAndFortyPercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.fortyAndFiftyFive < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.fortyAndFiftyFive AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS fortyAndFiftyFivePercent,
  CASE WHEN a.p IS NOT NULL THEN COALESCE(CAST(CASE WHEN (a.fiftyFive < 0) <> (a.p < 0) THEN -1 ELSE 1 END
      * ((200 * abs(CAST(a.fiftyFive AS HUGEINT)) + abs(CAST(a.p AS HUGEINT))) // NULLIF(2 * abs(CAST(a.p AS HUGEINT)), 0)) AS DOUBLE) / 100, 0.0) END AS fiftyFivePercent
FROM gender g FULL OUTER JOIN age a
  ON g.site IS NOT DISTINCT FROM a.site AND g.time_day = a.time_day AND g.time_hour = a.time_hour
