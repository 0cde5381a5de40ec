-- The four sources and the reissue as text under canonical names. "has" lists a source's columns.
SELECT 'prod_history' AS fuente, 1 AS source_rank, row_ord, idpozo::VARCHAR AS pozo_id, empresa,
       cuenca, provincia, yacimiento, formacion, tipo_recurso, anio::VARCHAR AS anio,
       mes::VARCHAR AS mes_num, prod_pet::VARCHAR AS petroleo_m3, prod_gas::VARCHAR AS gas_mm3,
       prod_agua::VARCHAR AS agua_m3,
       ['empresa', 'cuenca', 'provincia', 'yacimiento', 'formacion', 'tipo_recurso',
        'petroleo_m3', 'gas_mm3', 'agua_m3'] AS has
FROM prod_history
UNION ALL BY NAME
SELECT 'prod_2024' AS fuente, 2 AS source_rank, row_ord, id_pozo::VARCHAR AS pozo_id,
       operadora AS empresa, cuenca, campo AS yacimiento, tiporecurso AS tipo_recurso, periodo,
       petroleo AS petroleo_m3, gas AS gas_mm3, agua AS agua_m3,
       ['empresa', 'cuenca', 'yacimiento', 'tipo_recurso', 'periodo',
        'petroleo_m3', 'gas_mm3', 'agua_m3'] AS has
FROM prod_2024
UNION ALL BY NAME
SELECT 'prod_2025' AS fuente, 3 AS source_rank, row_ord, sigla AS pozo_id, empresa, cuenca,
       provincia, yac AS yacimiento, formacion, anio_mes AS periodo, pet_m3 AS petroleo_m3,
       produccion_gas AS gas_mm3, produccion_agua AS agua_m3,
       ['empresa', 'cuenca', 'provincia', 'yacimiento', 'formacion', 'periodo',
        'petroleo_m3', 'gas_mm3', 'agua_m3'] AS has
FROM prod_2025
UNION ALL BY NAME
SELECT fuente, 4 AS source_rank, row_ord, pozoid::VARCHAR AS pozo_id, empresa, fecha AS periodo,
       produccion_petroleo AS petroleo_m3, gas_mm3,
       ['empresa', 'periodo', 'petroleo_m3', 'gas_mm3'] AS has
FROM (SELECT 'prod_2026' AS fuente, * FROM prod_2026
      UNION ALL SELECT 'prod_2026_reissue', * FROM prod_2026_reissue)
