-- uses: check_counts
SELECT chequeo, coalesce(cases, 0) AS registros_afectados,
       coalesce(round_even(share * 1000, 0) / 1000, 0) AS pct_del_total, severidad, descripcion
FROM (VALUES
    ('produccion_negativa', 'alta', 'Oil, gas or water volumes below zero'),
    ('fecha_futura', 'alta', 'Reports dated after the as-of day'),
    ('fecha_invalida', 'media', 'Reports whose period is not a date, which no time series can show'),
    ('sin_empresa', 'media', 'Reports that name no operator, so that no group gets their output'),
    ('sin_pozo_id', 'alta', 'Reports that name no well, of which only one per date is kept'),
    ('water_cut_invalido', 'baja', 'Water cuts below 0% or above 100%'),
    ('salto_mensual_brusco', 'media',
     'Months whose BOE is far from the month before, which suggests an incomplete delivery')
) AS checks(chequeo, severidad, descripcion)
LEFT JOIN (SELECT *, cases / (SELECT count(*) FROM facts) * 100 AS share FROM check_counts)
    USING (chequeo)
