-- Raw rows per licence code.
SELECT platform_code AS hvfhs_license_num, count(*) AS trips FROM conform_trips WHERE service = 'hvfhv' GROUP BY 1
