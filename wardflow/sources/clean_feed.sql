-- The monitor messages with NaN as null, and their times on the UTC clock.
SELECT * REPLACE (make_timestamp(epoch_us(measured_at)) AS measured_at,
                  make_timestamp(epoch_us(received_at)) AS received_at,
                  CASE WHEN isfinite(reading) THEN reading END AS reading)
FROM monitor_feed
