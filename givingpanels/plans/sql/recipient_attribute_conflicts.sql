-- Recipients filed under two or more exact attribute combinations.
WITH g AS (SELECT * FROM itemized_gifts WHERE recipient_rid IS NOT NULL)
SELECT recipient_rid AS rid,
       count(DISTINCT (recipient_name, recipient_party, recipient_type, recipient_state, seat, candidate_cfscore)) AS n_combinations,
       count(*) AS n_rows, count(DISTINCT recipient_name) AS n_names, count(DISTINCT seat) AS n_seats
FROM g GROUP BY recipient_rid
HAVING count(DISTINCT (recipient_name, recipient_party, recipient_type, recipient_state, seat, candidate_cfscore)) >= 2
