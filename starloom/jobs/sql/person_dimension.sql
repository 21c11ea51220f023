-- First-draft customer dimension keyed by person; store contacts included, one row per account.
SELECT CAST(row_number() OVER (ORDER BY c.person_id, c.customer_id) AS BIGINT) AS individual_customer_key,
       c.person_id AS individual_customer_id,
       coalesce(p.first_name, 'Unknown') AS first_name,
       coalesce(p.last_name, 'Unknown') AS last_name
FROM src_customer c
JOIN src_person p ON p.business_entity_id = c.person_id
WHERE c.person_id IS NOT NULL
