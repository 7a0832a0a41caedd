-- Fields of every customer feed address that is a JSON object.
SELECT line_no, CASE WHEN json_type(address, '$.street') = 'VARCHAR' THEN json_extract_string(address, '$.street') END AS street, CASE WHEN json_type(address, '$.city') = 'VARCHAR' THEN json_extract_string(address, '$.city') END AS city, CASE WHEN json_type(address, '$.state') = 'VARCHAR' THEN json_extract_string(address, '$.state') END AS state,
       CASE WHEN json_type(address, '$.postalCode') = 'VARCHAR' THEN json_extract_string(address, '$.postalCode') END AS postal_code, CASE WHEN json_type(address, '$.country') = 'VARCHAR' THEN json_extract_string(address, '$.country') END AS country
FROM customer_feed
WHERE CASE WHEN address IS NULL THEN NULL WHEN json_valid(address) THEN json_type(address) = 'OBJECT' ELSE false END
