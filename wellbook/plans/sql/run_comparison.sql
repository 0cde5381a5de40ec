SELECT medida, e.amount AS antes, l.amount AS despues, l.amount - e.amount AS diferencia,
       (l.amount - e.amount) / nullif(e.amount, 0) * 100 AS cambio_pct,
       l.amount < e.amount AS disminuye
FROM QUERY(run_measures) e JOIN QUERY(reissued_run_measures) l USING (medida)
