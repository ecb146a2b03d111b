-- Distinct moiety and ATC code pairs of single-ingredient products with a known ATC code.
SELECT DISTINCT moiety, atc AS atc_code FROM product_dictionary
WHERE moiety IS NOT NULL AND atc IS NOT NULL AND atc <> 'n/a' AND NOT contains(moiety, ' + ')
