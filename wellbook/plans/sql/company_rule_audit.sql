-- uses: company_grouping
SELECT *, CASE WHEN nombres = 0 THEN 'sin_uso' WHEN registros_ganados = 0 THEN 'tapada'
               ELSE 'activa' END AS estado
FROM (SELECT r.rule_id, grupo, patron, count(empresa) AS nombres,
             coalesce(sum(g.registros), 0)::BIGINT AS registros,
             coalesce(sum(g.registros) FILTER (g.rule_id = r.rule_id), 0)::BIGINT AS registros_ganados,
             coalesce(sum(g.registros) FILTER (empresa_grupo <> grupo), 0)::BIGINT AS registros_cedidos
      FROM company_rules r LEFT JOIN company_grouping g ON contains(empresa, patron)
      GROUP BY ALL)
