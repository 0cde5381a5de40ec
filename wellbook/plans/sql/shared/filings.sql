SELECT row_ord, idpozo, anio, anio * 12 + mes - 1 AS m, make_date(anio, mes, 1) AS fecha,
       CLEAN(empresa) AS empresa, CLEAN(yacimiento) AS yacimiento, CLEAN(sigla) AS sigla,
       coalesce(FINITE(prod_pet), 0) AS oil, coalesce(FINITE(prod_gas), 0) AS gas,
       coalesce(FINITE(prod_agua), 0) AS water, make_timestamp(epoch_us(fechaingreso)) AS entered
FROM prod_history
WHERE idpozo IS NOT NULL AND anio BETWEEN 1900 AND 2026 AND mes BETWEEN 1 AND 12
