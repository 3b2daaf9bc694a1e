SELECT filter_id, type, titles, pct, format('{:,} ({:.1f}%)', titles, pct) AS label
FROM (
  SELECT filter_id, type, titles, ROUND1N(x) AS pct
  FROM (
    SELECT filter_id, type, titles, CAST(titles AS DOUBLE) / sum(titles) OVER (PARTITION BY filter_id) * 100.0 AS x
    FROM (SELECT filter_id, type, CAST(count(*) AS BIGINT) AS titles FROM fsel WHERE type IS NOT NULL GROUP BY ALL)
  )
)
