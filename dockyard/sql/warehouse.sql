-- Result tables of the bike-share warehouse, built from the loaded feeds.
-- Runs in the database holding trips, riders, stations, bikes and station_status.

-- Activity per start day and start station: records, distinct trips, bikes, riders.
CREATE TABLE res_daily_station_trips USING parquet AS
SELECT CAST(start_time AS DATE)  AS trip_date,
       start_station_id,
       COUNT(*)                  AS n_records,
       COUNT(DISTINCT trip_id)   AS n_trips,
       COUNT(DISTINCT bike_id)   AS n_bikes,
       COUNT(DISTINCT rider_id)  AS n_riders
FROM trips
GROUP BY CAST(start_time AS DATE), start_station_id;

-- Current profile per account: the version with the latest updated_at.
CREATE TABLE res_current_riders USING parquet AS
SELECT rider_id, v.updated_at, v.display_name, v.email, v.plan, v.signup_date,
       v.birth_year, v.gender, v.postcode
FROM (
  SELECT rider_id,
         max(struct(updated_at, display_name, email, plan, signup_date,
                    birth_year, gender, postcode)) AS v
  FROM riders
  GROUP BY rider_id
);

-- Latest snapshot per station, whatever order snapshots arrived in.
CREATE TABLE res_latest_status USING parquet AS
SELECT station_id, v.reported_at, v.bikes_available, v.ebikes_available,
       v.docks_available, v.is_renting, v.is_returning
FROM (
  SELECT station_id,
         max(struct(reported_at, bikes_available, ebikes_available,
                    docks_available, is_renting, is_returning)) AS v
  FROM station_status
  GROUP BY station_id
);
