SELECT CAST(min(catalog_year) AS INTEGER) AS min_year,
       CAST(max(catalog_year) AS INTEGER) AS max_year,
       CAST(CASE WHEN min(catalog_year) IS NULL THEN NULL
                 WHEN max(catalog_year) < 2015 THEN min(catalog_year)
                 ELSE greatest(min(catalog_year), 2015) END AS INTEGER) AS default_lo,
       CAST(max(catalog_year) AS INTEGER) AS default_hi
FROM cat
