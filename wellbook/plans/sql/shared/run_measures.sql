-- uses: table_controls, dataset_summary
SELECT tabla AS medida, filas AS amount FROM table_controls
UNION ALL
SELECT unnest(['registros', 'pozos', 'empresas', 'yacimientos']),
       unnest([registros, pozos, empresas, yacimientos])
FROM dataset_summary
