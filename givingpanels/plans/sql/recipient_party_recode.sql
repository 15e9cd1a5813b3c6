-- Party codes recoded to democrat / republican / NULL; NaN scores become NULL.
SELECT matrix_col, cycle,
       CASE WHEN lower(trim(party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('100', 'democrat', 'democratic', 'dem', 'd') THEN 'democrat'
            WHEN lower(trim(party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('200', 'republican', 'rep', 'gop', 'r') THEN 'republican'
       END AS recipient_party,
       CASE WHEN isnan(recipient_cfscore) THEN NULL ELSE recipient_cfscore END AS recipient_cfscore
FROM recipient_cycles
