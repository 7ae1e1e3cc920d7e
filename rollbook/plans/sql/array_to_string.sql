SELECT uuid, mailing_address,
    regexp_extract(mailing_address, '(?s)^(?:[^,]*,){4}(.*)', 1) AS lost_text
FROM legacy_parsed WHERE mailing_address IS NOT NULL
