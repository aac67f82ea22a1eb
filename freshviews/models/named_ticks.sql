-- Newest ticks with the name of their exchange, where it is known.
SELECT t.*, e.exchange_name
FROM {{ ref('latest_ticks') }} t
LEFT JOIN {{ ref('exchanges') }} e ON t.exchange_id = e.id
