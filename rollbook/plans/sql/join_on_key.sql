SELECT uuid, l.name, l.dob, l.sex, r.email_address, r.street, r.city, r.state, r.zipcode
FROM current_raw AS l JOIN current_parsed AS r USING (uuid)
