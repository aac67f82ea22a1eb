-- Per exchange, how many symbols it has, how many of them are movers, and the greatest change among those.
SELECT n.exchange_name, n.n_symbols, coalesce(m.n_movers, 0) AS n_movers, m.top_change_pct
FROM (
  SELECT exchange_name, count(*) AS n_symbols
  FROM {{ ref('named_ticks') }}
  GROUP BY exchange_name
) n
LEFT JOIN (
  SELECT exchange_name, count(*) AS n_movers, max(abs(price_change_pct)) AS top_change_pct
  FROM {{ ref('movers') }}
  GROUP BY exchange_name
) m ON n.exchange_name <=> m.exchange_name
