SELECT cluster_id, count(DISTINCT uuid) AS account_count, count(*) AS row_count,
    any_value(name ORDER BY uuid DESC, name) AS name,
    any_value(dob ORDER BY uuid DESC, dob) AS dob,
    any_value(sex ORDER BY uuid DESC, sex) AS sex,
    any_value(email_address ORDER BY uuid DESC, email_address) AS email_address,
    any_value(mailing_address ORDER BY uuid DESC, mailing_address) AS mailing_address
FROM current_parsed JOIN (${plans/duplicate_account_clusters}) USING (uuid)
GROUP BY cluster_id
