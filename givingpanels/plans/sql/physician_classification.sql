-- Physician flag per contributor row: type exactly 'I' and the trimmed,
-- lower-cased occupation matches an include pattern and no exclude pattern.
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
