-- First version of the individual-customer dimension.
SELECT CAST(row_number() OVER (ORDER BY c.customer_id) AS BIGINT) AS individual_customer_key,
       c.customer_id AS individual_customer_id,
       coalesce(p.first_name, 'Unknown') AS first_name,
       coalesce(p.last_name, 'Unknown') AS last_name,
       TIMESTAMP '2011-05-31 00:00:00' AS valid_from,
       TIMESTAMP '9999-12-31 00:00:00' AS valid_to
FROM src_customer c
JOIN src_person p ON p.business_entity_id = c.person_id
WHERE c.person_id IS NOT NULL AND c.store_id IS NULL
