-- uses: reports as named_rows, name_groups
SELECT empresa, empresa_grupo, rule_id, count(*) AS registros
FROM named_rows JOIN name_groups ON name = empresa GROUP BY ALL
