SELECT type, titles, pct, format('{:,} ({:.1f}%)', titles, pct) AS label
FROM (
  SELECT type, titles, ROUND1N(x) AS pct
  FROM (
    SELECT type, titles, CAST(titles AS DOUBLE) / sum(titles) OVER () * 100.0 AS x
    FROM (SELECT type, CAST(count(*) AS BIGINT) AS titles FROM sel WHERE type IS NOT NULL GROUP BY type)
  )
)
