SELECT place_id, reasons FROM (
  SELECT place_id, list_filter([CASE WHEN lat IS NULL OR lng IS NULL THEN 'no_position' END,
    CASE WHEN population IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(population, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(population, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL THEN 'bad_population' END,
    CASE WHEN population_proper IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(population_proper, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(population_proper, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL THEN 'bad_population_proper' END,
    CASE WHEN (CASE WHEN regexp_matches(regexp_replace(population_proper, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(population_proper, '^\s+|\s+$', '', 'g') AS BIGINT) END) > (CASE WHEN regexp_matches(regexp_replace(population, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(population, '^\s+|\s+$', '', 'g') AS BIGINT) END) THEN 'proper_above_total' END,
    CASE WHEN regexp_replace(city, '^\s+|\s+$', '', 'g') <> city THEN 'padded_name' END], lambda x: x IS NOT NULL) AS reasons FROM places)
WHERE len(reasons) > 0
