-- Generic and actual products of every named moiety and the packs of both.
WITH r AS (SELECT DISTINCT code, entity, name, vtmid, vpid, apid FROM drug_release),
vmp AS (
    SELECT v.code, v.name, t.code AS vtmid, t.name AS moiety
    FROM r v JOIN r t ON t.entity = 'VTM' AND t.code = v.vtmid
    WHERE v.entity = 'VMP' AND t.name IS NOT NULL
      AND EXISTS (SELECT 1 FROM r k WHERE k.entity = 'VMPP' AND k.vpid = v.code)
      AND EXISTS (SELECT 1 FROM r a JOIN r k ON k.entity = 'AMPP' AND k.apid = a.code WHERE a.entity = 'AMP' AND a.vpid = v.code)
)
SELECT vtmid, moiety, 'VPID' AS dmdtype, code AS dmdcode, name FROM vmp
UNION ALL
SELECT v.vtmid, v.moiety, 'VPPID', k.code, k.name FROM vmp v JOIN r k ON k.entity = 'VMPP' AND k.vpid = v.code
UNION ALL
SELECT v.vtmid, v.moiety, 'APID', a.code, a.name FROM vmp v JOIN r a ON a.entity = 'AMP' AND a.vpid = v.code
WHERE a.code IN (SELECT apid FROM r WHERE entity = 'AMPP')
UNION ALL
SELECT v.vtmid, v.moiety, 'APPID', k.code, k.name
FROM vmp v JOIN r a ON a.entity = 'AMP' AND a.vpid = v.code JOIN r k ON k.entity = 'AMPP' AND k.apid = a.code
