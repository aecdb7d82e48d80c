h AS (SELECT CAST(hour(date) AS INTEGER) AS hour, sum(A02BC) AS A02BC, sum(A10BA) AS A10BA, sum(C07AB) AS C07AB, sum(C09AA) AS C09AA, sum(C10AA) AS C10AA, sum(J01CA) AS J01CA, sum(N02BB) AS N02BB, sum(N06AB) AS N06AB, sum(R05CB) AS R05CB, sum(D07AC) AS D07AC FROM clean_hourly GROUP BY 1),
l AS (UNPIVOT h ON A02BC, A10BA, C07AB, C09AA, C10AA, J01CA, N02BB, N06AB, R05CB, D07AC INTO NAME atc_code VALUE units),
r AS (SELECT atc_code, hour, units,
             row_number() OVER (PARTITION BY atc_code ORDER BY units DESC, hour) AS pos,
             sum(units) OVER (PARTITION BY atc_code) AS total FROM l)
SELECT atc_code, hour AS peak_hour, units AS peak_units, units / NULLIF(total, 0) AS peak_share
FROM r WHERE pos = 1
