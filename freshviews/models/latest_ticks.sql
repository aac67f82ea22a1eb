-- The newest tick of each symbol.
SELECT latest.*
FROM (
  SELECT max_by(struct(*), struct(event_time, commit_id, quote_volume_24h, last_price, exchange_id, price_change_pct)) AS latest
  FROM {{ ref('ticker') }}
  WHERE symbol IS NOT NULL
  GROUP BY symbol
)
