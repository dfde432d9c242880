SELECT event_timestamp, service_name, user_name,
    timezone('America/New_York', timezone('UTC', event_timestamp)) AS event_timestamp_et,
    timezone('America/Los_Angeles', timezone('UTC', event_timestamp)) AS event_timestamp_pt,
    event_timestamp_et::DATE AS business_day_et
FROM recent
