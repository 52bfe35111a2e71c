-- Per UTC day of posting: events, events over an hour late, longest delay in seconds.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000)::BIGINT AS n_late,
       max(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM chat_events GROUP BY 1
