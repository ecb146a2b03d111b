-- Covariate and measurement code lists merged on the code with a full outer join.
WITH a AS (SELECT DISTINCT code, category AS covariate FROM code_list WHERE list_name = 'covariate'),
     b AS (SELECT DISTINCT code, category AS mtype FROM code_list WHERE list_name = 'measurement')
SELECT coalesce(a.code, b.code) AS code, a.covariate, b.mtype
FROM a FULL OUTER JOIN b ON a.code = b.code
