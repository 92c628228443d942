-- The saturation messages that arrived within an hour.
-- uses: clean_feed
SELECT * FROM clean_feed WHERE channel IN ('SpO2', 'SAO2') AND received_at <= measured_at + INTERVAL 60 MINUTE
