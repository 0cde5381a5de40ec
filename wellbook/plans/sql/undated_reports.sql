-- uses: scoped_reports, reports as named_rows, name_groups
SELECT source_rank, row_ord, r.pozo_id, empresa_grupo, boe,
       CASE WHEN source_rank = 1 THEN concat(anio, '-', mes_num) ELSE raw.periodo END AS periodo,
       CASE WHEN source_rank = 1 THEN
                CASE WHEN anio IS NULL OR mes_num IS NULL THEN 'ausente'
                     WHEN anio::INT NOT BETWEEN 1000 AND 9999 THEN 'anio' ELSE 'mes' END
            WHEN coalesce(p, '') = '' THEN 'ausente'
            WHEN regexp_replace(p, '\d', '0', 'g') NOT IN
                ('000000', '0000-00', '0000-00-00', '0000/00/00', '0000-00-00 00:00:00') THEN 'formato'
            WHEN p[1] = '0' THEN 'anio'
            WHEN regexp_replace(p, '\D', '', 'g')[5:6] NOT BETWEEN '01' AND '12' THEN 'mes'
            ELSE 'dia_hora' END AS motivo,
       place = 1 AS conservada
FROM scoped_reports r JOIN parsed_rows raw USING (source_rank, row_ord)
JOIN name_groups ON name = coalesce(r.empresa, 'NAN')
WHERE r.fecha IS NULL
