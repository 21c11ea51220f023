-- Private buyers: accounts with a person and no store, joined to that person's raw names.
SELECT c.customer_id, p.first_name, p.last_name
FROM src_customer c
JOIN src_person p ON p.business_entity_id = c.person_id
WHERE c.person_id IS NOT NULL AND c.store_id IS NULL
