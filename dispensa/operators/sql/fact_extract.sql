SELECT date AS "Date", outlet_id AS "OutletID", atc_code AS "ATCCode", units AS "Units" FROM sales_long
