SELECT atc_code AS "ATCCode", drug_name AS "DrugName", drug_group AS "DrugGroup" FROM atc_categories
