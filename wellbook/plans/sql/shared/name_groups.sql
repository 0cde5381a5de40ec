-- The group of each cleaned operator name in named_rows.
SELECT name, min(rule_id) AS rule_id,
       coalesce(arg_min(grupo, rule_id),
                CASE WHEN name = '' THEN 'Otra' ELSE word[1] || lower(word[2:]) END) AS empresa_grupo
FROM (SELECT name, regexp_extract(name, '^[^SPACES]*') AS word
      FROM (SELECT DISTINCT coalesce(empresa, 'NAN') AS name FROM named_rows))
LEFT JOIN company_rules ON contains(name, patron)
GROUP BY name, word
