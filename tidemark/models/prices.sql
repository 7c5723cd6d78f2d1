-- Silver prices model: one standardized price row per quote row.
-- date and time are taken in UTC whatever the session time zone is;
-- both stay NULL when quoted_at is NULL.
symbol,
price,
to_date(convert_timezone('UTC', quoted_at)) AS date,
date_format(convert_timezone('UTC', quoted_at), 'HH:mm:ss') AS time
