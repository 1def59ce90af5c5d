WITH latest AS (
  SELECT createTime, task, result, cameraId FROM recognize_result
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY storeTime DESC, createTime NULLS FIRST, task NULLS FIRST, result NULLS FIRST, cameraId NULLS FIRST) = 1
), decoded AS (
  SELECT cameraId, createTime, CASE task
    WHEN 'gender' THEN CASE WHEN regexp_full_match(substr(t[1], 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[1], 6) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[2], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[2], 8) AS BIGINT) END
    WHEN 'age' THEN CASE WHEN regexp_full_match(substr(t[5], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[5], 7) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[6], 8), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[6], 8) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[7], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[7], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[8], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[8], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[9], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[9], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[10], 9), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[10], 9) AS BIGINT) END + CASE WHEN regexp_full_match(substr(t[4], 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(t[4], 7) AS BIGINT) END END AS people
  FROM (SELECT *, string_split(result, ',') AS t FROM latest WHERE createTime IS NOT NULL AND cameraId IS NOT NULL)
), marked AS (
  SELECT *, CASE WHEN createTime - lag(createTime) OVER w < INTERVAL 60 SECONDS THEN 0 ELSE 1 END AS starts
  FROM decoded WHERE people > 0 WINDOW w AS (PARTITION BY cameraId ORDER BY createTime)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY cameraId ORDER BY createTime ROWS UNBOUNDED PRECEDING) AS ride FROM marked
), rides AS (
  SELECT cameraId, min(createTime) AS ride_start, max(createTime) AS ride_end FROM numbered GROUP BY cameraId, ride
), placed AS (
  SELECT i.site, i.elevator, r.ride_start, r.ride_end FROM rides r JOIN camera_installs i
    ON i.cameraId = r.cameraId AND i.installed_at <= r.ride_start AND (i.removed_at IS NULL OR i.removed_at > r.ride_start)
  QUALIFY row_number() OVER (PARTITION BY r.cameraId, r.ride_start ORDER BY i.installed_at DESC, i.install_id DESC) = 1
), daily AS (
  SELECT site, elevator, d.midnight, greatest(ride_start AT TIME ZONE 'UTC', d.midnight) AS since,
    least(ride_end AT TIME ZONE 'UTC', d.midnight + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS until
  FROM placed, unnest(generate_series(date_trunc('day', ride_start AT TIME ZONE 'UTC'), ride_end AT TIME ZONE 'UTC', INTERVAL 1 DAY)) AS d(midnight)
), moments AS (
  -- A number can only grow when a ride begins, so the peak is at the start of one.
  SELECT a.site, a.midnight, a.since, count(DISTINCT b.elevator) AS lifts
  FROM (SELECT DISTINCT site, midnight, since FROM daily) a JOIN daily b
    ON b.site = a.site AND b.midnight = a.midnight AND b.since <= a.since AND b.until >= a.since
  GROUP BY ALL
), used AS (
  SELECT site, midnight, count(DISTINCT elevator) AS lifts_used FROM daily GROUP BY ALL
)
SELECT m.site, CAST(m.midnight AS DATE) AS day, u.lifts_used, m.lifts AS peak_lifts, m.since AT TIME ZONE 'UTC' AS peak_at
FROM moments m JOIN used u ON u.site = m.site AND u.midnight = m.midnight
QUALIFY row_number() OVER (PARTITION BY m.site, m.midnight ORDER BY m.lifts DESC, m.since) = 1
