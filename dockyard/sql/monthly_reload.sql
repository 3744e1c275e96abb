SET lo=2025-03-01; SET hi=2025-06-30;
CREATE TABLE trips_per_day (trip_date DATE, n_trips BIGINT, loaded_from STRING, trip_month STRING)
USING parquet PARTITIONED BY (trip_month);

INSERT OVERWRITE TABLE trips_per_day PARTITION (trip_month)
SELECT CAST(start_time AS DATE) AS trip_date, COUNT(DISTINCT trip_id) AS n_trips, '${hiveconf:lo}' AS loaded_from,
       DATE_FORMAT(start_time, 'yyyy-MM') AS trip_month
FROM trips
WHERE CAST(start_time AS DATE) BETWEEN DATE'${hiveconf:lo}' AND DATE'${hiveconf:hi}'
GROUP BY CAST(start_time AS DATE), DATE_FORMAT(start_time, 'yyyy-MM');

SET lo=2025-06-15; SET hi=2025-08-31;
INSERT OVERWRITE TABLE trips_per_day PARTITION (trip_month)
SELECT CAST(start_time AS DATE) AS trip_date, COUNT(DISTINCT trip_id) AS n_trips, '${hiveconf:lo}' AS loaded_from,
       DATE_FORMAT(start_time, 'yyyy-MM') AS trip_month
FROM trips
WHERE CAST(start_time AS DATE) BETWEEN DATE'${hiveconf:lo}' AND DATE'${hiveconf:hi}'
GROUP BY CAST(start_time AS DATE), DATE_FORMAT(start_time, 'yyyy-MM');

SELECT trip_date, n_trips, loaded_from, trip_month FROM trips_per_day
