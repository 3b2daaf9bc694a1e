-- The default selection: catalog rows whose year lies in the default range.
SELECT cat.*
FROM cat, (
  SELECT CASE WHEN min(catalog_year) IS NULL THEN NULL
              WHEN max(catalog_year) < 2015 THEN min(catalog_year)
              ELSE greatest(min(catalog_year), 2015) END AS lo,
         max(catalog_year) AS hi
  FROM cat
) b
WHERE cat.catalog_year BETWEEN b.lo AND b.hi
