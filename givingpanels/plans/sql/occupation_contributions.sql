-- Physician matrix cells in cycles 1980-2024 with both sides' attributes.
WITH phys AS (
WITH c AS (
  SELECT matrix_row, cid, contributor_type,
         lower(trim(coalesce(most_recent_contributor_occupation, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS occ
  FROM contributors
)
SELECT matrix_row, cid,
       coalesce(contributor_type = 'I', false)
       AND regexp_matches(occ, '(?:\bphysician\b)|(?:medical doctor)|(?:doctor of medicine)|(?:\bsurgeon\b)|(?:anesthesiolog)|(?:psychiatrist)|(?:pediatrician)|(?:radiologist)|(?:cardiolog)|(?:dermatolog)|(?:neurolog)|(?:ophthalmolog)|(?:urologist)|(?:hospitalist)|(?:neurosurgeon)|(?:oncolog)|(?:internist)|(?:family physician)|(?:family medicine)|(?:emergency physician)|(?:obstetrician)|(?:gynecolog)|(?:orthop(?:ae)?dic surgeon)|(?:otolaryngolog)|(?:gastroenterolog)|(?:nephrolog)|(?:pulmonolog)|(?:endocrinolog)|(?:pathologist)')
       AND NOT regexp_matches(occ, 'assistant|optometr|chiropract|dentist|physical therapist|physicist|speech patholog|podiatr|acupuncture|veterinary|nurse anesthet|pathologist assistant|physician assistant')
       AS is_physician
FROM c

),
rec AS (
  SELECT matrix_col, cycle,
         CASE WHEN lower(trim(party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('100', 'democrat', 'democratic', 'dem', 'd') THEN 'democrat'
              WHEN lower(trim(party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('200', 'republican', 'rep', 'gop', 'r') THEN 'republican'
         END AS recipient_party,
         CASE WHEN isnan(recipient_cfscore) THEN NULL ELSE recipient_cfscore END AS recipient_cfscore
  FROM recipient_cycles
),
contrib AS (
  SELECT m.matrix_row, m.matrix_col, c.cid, r.cycle, m.amount, r.recipient_cfscore, r.recipient_party,
         c.most_recent_contributor_zipcode AS contributor_zipcode,
         c.most_recent_contributor_state AS contributor_state,
         CASE WHEN isnan(c.contributor_cfscore) THEN NULL ELSE c.contributor_cfscore END AS contributor_cfscore
  FROM matrix_cells m
  JOIN contributors c ON c.matrix_row = m.matrix_row
  JOIN phys p ON p.matrix_row = c.matrix_row AND p.is_physician
  JOIN rec r ON r.matrix_col = m.matrix_col
  WHERE r.cycle BETWEEN 1980 AND 2024
)
SELECT * FROM contrib
