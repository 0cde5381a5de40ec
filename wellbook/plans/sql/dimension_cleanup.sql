-- uses: four_sources
SELECT columna, CLEAN(raw) AS valor, count(*) AS registros, count(DISTINCT raw) AS grafias,
       count(DISTINCT fuente)::INT AS fuentes, any_value(raw ORDER BY uses DESC, raw) AS grafia_comun
FROM (SELECT *, count(*) OVER (PARTITION BY columna, raw) AS uses
      FROM (SELECT fuente, has,
                   unnest(['empresa', 'cuenca', 'provincia', 'yacimiento', 'formacion',
                           'tipo_recurso']) AS columna,
                   unnest([empresa, cuenca, provincia, yacimiento, formacion, tipo_recurso]) AS raw
            FROM four_sources)
      WHERE list_contains(has, columna))
GROUP BY ALL
