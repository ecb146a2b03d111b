-- Every patient row with its death registration and linkage rows left-joined on patid and pracid.
SELECT p.*, d.dor, d.dod, d.match_rank, d.cause, d.cause1, d.cause2, d.cause3, d.cause4, d.cause5, d.cause6,
       d.cause7, d.cause8, d.cause9, d.cause10, d.cause11, d.cause12, d.cause13, d.cause14, d.cause15,
       l.linkdate, l.hes_apc_e, l.ons_death_e, l.lsoa_e, l.hes_op_e, l.hes_ae_e, l.e2019_imd_5
FROM patient p
LEFT JOIN death_registration d ON d.patid = p.patid AND d.pracid = p.pracid
LEFT JOIN linkage_eligibility l ON l.patid = p.patid AND l.pracid = p.pracid
