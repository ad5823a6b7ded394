SELECT panchayat_code, regexp_replace(panchayat_name, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS name
FROM council_list
