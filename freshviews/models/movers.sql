-- Symbols that moved by more than 3 percent at a volume of more than 10 million.
SELECT *
FROM {{ ref('named_ticks') }}
WHERE abs(price_change_pct) > 3.0 AND NOT isnan(price_change_pct)
  AND quote_volume_24h > 10000000 AND NOT isnan(quote_volume_24h)
