SELECT atc_code, drug_name, drug_group FROM atc_categories
