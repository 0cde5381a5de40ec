SELECT anio_mes, empresa_grupo, e.boe AS boe_antes, e.pozos_activos AS pozos_antes, l.boe,
       l.pozos_activos,
       CASE WHEN e.boe IS NULL THEN 'alta' WHEN l.boe IS NULL THEN 'baja'
            WHEN e.boe = l.boe AND e.pozos_activos = l.pozos_activos THEN 'igual'
            ELSE 'cambio' END AS cambio
FROM QUERY(monthly_production) e
FULL JOIN QUERY(reissued_monthly_production) l USING (anio_mes, empresa_grupo)
