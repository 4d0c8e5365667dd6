SELECT entry_id,
       CASE WHEN coalesce(length(access_code), 0) < 10 THEN 'too_short' ELSE concat_ws(',',
           if(regexp_matches(access_code, '\p{Lu}'), NULL, 'no_upper'),
           if(regexp_matches(access_code, '\p{Ll}'), NULL, 'no_lower'),
           if(regexp_matches(access_code, '\p{Nd}'), NULL, 'no_digit'),
           if(regexp_matches(access_code, '[^\p{Lu}\p{Ll}\p{Nd}]'), NULL, 'no_symbol')) END AS violations,
       violations = '' AS passed
FROM client_profiles
