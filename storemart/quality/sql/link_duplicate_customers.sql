WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(regexp_replace(email, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS contact
    FROM raw_customers
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, right(regexp_replace(phone, '\D', '', 'g'), 9) AS contact
    FROM raw_customers
    WHERE length(contact) = 9
),
reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN contacts AS a ON a.customer_id = reached.other JOIN contacts AS b USING (contact)
)
SELECT customer_id, min(other) AS master_customer_id, count(*) AS group_size FROM reached GROUP BY ALL
