-- Products whose moiety contains 'OL' in any letter case, with their vtmid, dmdid and prodcodeid in long form.
WITH m AS (SELECT * FROM product_dictionary WHERE moiety IS NOT NULL AND contains(lower(moiety), 'ol'))
SELECT DISTINCT moiety, productname, 'vtmid' AS dmdtype, vtmid AS dmdcode FROM m WHERE vtmid IS NOT NULL
UNION
SELECT DISTINCT moiety, productname, 'dmdid', dmdid FROM m WHERE dmdid IS NOT NULL
UNION
SELECT DISTINCT moiety, productname, 'prodcodeid', prodcodeid FROM m WHERE prodcodeid IS NOT NULL
