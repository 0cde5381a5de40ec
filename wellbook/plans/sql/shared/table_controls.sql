-- uses: monthly_production, field_production, top_wells, well_efficiency, market_share
-- uses: new_wells, decline_curves, quality_report
SELECT tabla, filas, coalesce(control, 0)::DOUBLE AS control
FROM (
    SELECT '01_produccion_mensual', count(*), sum(boe) FROM monthly_production
    UNION ALL SELECT '02_por_yacimiento', count(*), sum(boe) FROM field_production
    UNION ALL SELECT '03_top_pozos', count(*), sum(boe_acumulado) FROM top_wells
    UNION ALL SELECT '04_eficiencia_pozos', count(*), sum(meses) FROM well_efficiency
    UNION ALL SELECT '05_market_share', count(*), sum(boe) FROM market_share
    UNION ALL SELECT '06_nuevos_pozos', count(*), sum(pozos_nuevos) FROM new_wells
    UNION ALL SELECT '07_raw_filtrado', count(*), sum(boe) FROM facts
    UNION ALL SELECT '08_declinacion_cohortes', count(*), sum(pozos_en_muestra) FROM decline_curves
    UNION ALL SELECT '09_data_quality', count(*), sum(registros_afectados) FROM quality_report
) AS controls(tabla, filas, control)
