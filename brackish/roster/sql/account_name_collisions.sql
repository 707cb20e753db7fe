SELECT account_name, count(DISTINCT email) AS n_emails, count(*) AS n_lines, count(DISTINCT list_id) AS n_lists,
    min(email) AS first_email
FROM {{roster_accounts}}
GROUP BY account_name
HAVING n_emails > 1
