-- The configured vital of each raw channel name.
SELECT channel, min(standard_name) AS standard_name
FROM (SELECT standard_name, unnest(source_names) AS channel FROM channel_config)
GROUP BY channel
