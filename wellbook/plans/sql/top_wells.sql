-- uses: well_totals
SELECT row_number() OVER (
           ORDER BY boe_acumulado DESC, pozo_id, empresa_grupo, yacimiento, formacion)::INT AS rank, *
FROM well_totals QUALIFY rank <= 200
