WITH RECURSIVE labelled AS (
    SELECT DISTINCT idpozo, CASE WHEN regexp_matches(sigla, '[0-9]') THEN CLEAN(sigla) END AS label
    FROM prod_history WHERE idpozo IS NOT NULL),
reach AS (
    SELECT DISTINCT idpozo, idpozo AS other FROM labelled
    UNION
    SELECT r.idpozo, b.idpozo
    FROM reach r JOIN labelled a ON a.idpozo = r.other JOIN labelled b USING (label))
SELECT r.idpozo, min(other) AS pozo_raiz, count(DISTINCT other) AS numeros,
       count(DISTINCT label) AS siglas
FROM reach r JOIN labelled l ON l.idpozo = other GROUP BY ALL
