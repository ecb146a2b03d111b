-- Outcome list entries split into ICD code, term and the dotless LIKE prefix.
SELECT DISTINCT
       CASE WHEN strpos(code, ' ') > 0 THEN substr(code, 1, strpos(code, ' ') - 1) ELSE code END AS icd_code,
       CASE WHEN strpos(code, ' ') > 0 THEN substr(code, strpos(code, ' ') + 1) END AS term,
       replace(CASE WHEN strpos(code, ' ') > 0 THEN substr(code, 1, strpos(code, ' ') - 1) ELSE code END, '.', '') || '%' AS lucode,
       category AS disease
FROM code_list WHERE list_name = 'outcome'
