SELECT DISTINCT rating FROM cat
