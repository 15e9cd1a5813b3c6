-- Filings arriving more than 365 days after the gift date, per cycle and recipient type.
WITH f AS (
  SELECT cycle, recipient_type,
         epoch_us(filed_at) - epoch_us(CAST(date AS TIMESTAMP)) AS delay_us, date
  FROM itemized_gifts
)
SELECT cycle, recipient_type, count(*) AS n_filings,
       count(*) FILTER (WHERE date IS NOT NULL AND delay_us > 31536000000000) AS n_late,
       count(*) FILTER (WHERE date IS NOT NULL AND delay_us > 31536000000000) / count(*) AS late_share,
       CAST(max(floor(delay_us / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM f GROUP BY cycle, recipient_type
