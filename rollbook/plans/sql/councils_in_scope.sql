SELECT district_name, block_name, panchayat_name, panchayat_code
FROM council_list
WHERE district_name IS DISTINCT FROM 'district_name'
