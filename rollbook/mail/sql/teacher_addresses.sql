SELECT DISTINCT teacher_id, email FROM teacher_contacts
WHERE regexp_matches(email, '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
